WITH moves AS (
  SELECT video_id, lead(video_id) OVER timeline AS next_video_id
  FROM actions
  WHERE action_type = 'watch' AND user_id IS NOT NULL AND video_id IS NOT NULL AND acted_at IS NOT NULL
  WINDOW timeline AS (PARTITION BY user_id ORDER BY acted_at, action_id)
  QUALIFY next_video_id <> video_id AND lead(acted_at) OVER timeline <= acted_at + INTERVAL 30 MINUTES
)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, next_video_id)::INTEGER AS place,
       next_video_id, count(*) AS num_moves, count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS move_share
FROM moves
GROUP BY video_id, next_video_id
