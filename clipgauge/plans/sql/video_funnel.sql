SELECT video_id, count(DISTINCT user_id) AS watchers,
       count(DISTINCT user_id) FILTER (action_type = 'like') AS likers,
       count(DISTINCT user_id) FILTER (action_type = 'comment') AS commenters,
       count(DISTINCT user_id) FILTER (action_type = 'share') AS sharers,
       count(DISTINCT user_id) FILTER (action_type IN ('like', 'comment', 'share')) / watchers AS reaction_rate
FROM actions SEMI JOIN (SELECT * FROM actions WHERE action_type = 'watch') USING (user_id, video_id)
WHERE video_id <> ''
GROUP BY video_id
