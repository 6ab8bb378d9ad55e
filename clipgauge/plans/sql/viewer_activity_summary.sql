SELECT user_id, user_name, count(action_id) AS num_actions,
       count(*) FILTER (action_type = 'watch') AS num_watches, count(*) FILTER (action_type = 'like') AS num_likes,
       count(DISTINCT video_id) AS num_videos, min(acted_at) AS first_at, max(acted_at) AS last_at
FROM (SELECT user_id, min(user_name) AS user_name FROM viewers WHERE user_id IS NOT NULL GROUP BY user_id)
LEFT JOIN actions USING (user_id)
GROUP BY ALL
