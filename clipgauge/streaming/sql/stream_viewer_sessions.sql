WITH pauses AS (
  SELECT *, acted_at > lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at) + INTERVAL 30 MINUTE AS after_pause
  FROM actions
  WHERE user_id IS NOT NULL AND acted_at IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY acted_at) AS session_no FROM pauses
)
SELECT user_id, min(acted_at) AS started_at, max(acted_at) AS ended_at, count(*) AS num_actions,
       count(*) FILTER (action_type = 'watch') AS num_watches, count(DISTINCT video_id) AS num_videos
FROM numbered
GROUP BY user_id, session_no
