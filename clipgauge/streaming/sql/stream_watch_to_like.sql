SELECT DISTINCT ON (watch_id) watched.action_id AS watch_id, watched.user_id, watched.video_id,
       watched.acted_at AS watched_at, liked.action_id AS like_id, liked.acted_at AS liked_at
FROM actions watched
LEFT JOIN (SELECT * FROM actions WHERE action_type = 'like') liked
  ON liked.user_id = watched.user_id AND liked.video_id = watched.video_id
  AND liked.acted_at BETWEEN watched.acted_at AND watched.acted_at + INTERVAL 1 HOUR
WHERE watched.action_type = 'watch'
  AND watched.user_id IS NOT NULL AND watched.video_id IS NOT NULL AND watched.acted_at IS NOT NULL
ORDER BY liked_at, like_id
