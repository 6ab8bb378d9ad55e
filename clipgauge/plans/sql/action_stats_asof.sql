WITH days AS (
  SELECT video_id, stats_day, max(views) AS views, max(engagement) AS engagement
  FROM audience
  WHERE video_id <> '' AND stats_day IS NOT NULL
  GROUP BY ALL
)
SELECT DISTINCT ON (action_id) action_id, actions.video_id, acted_at, stats_day, views, engagement
FROM actions LEFT JOIN days ON days.video_id = actions.video_id AND stats_day <= acted_at::DATE
ORDER BY action_id, stats_day DESC
