WITH days AS (
  SELECT video_id, stats_day, views,
         stats_day - dense_rank() OVER (PARTITION BY video_id ORDER BY stats_day)::INTEGER AS streak
  FROM readings
  WHERE video_id <> '' AND stats_day IS NOT NULL
)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY streak)::INTEGER AS streak_no,
       min(stats_day) AS first_day, max(stats_day) AS last_day,
       count(DISTINCT stats_day)::INTEGER AS num_days, max(views) AS peak_views
FROM days
GROUP BY video_id, streak
