WITH days AS (
  SELECT video_id, stats_day, max(views) AS views, max(engagement) AS engagement
  FROM audience
  WHERE video_id <> '' AND stats_day IS NOT NULL
  GROUP BY ALL
)
SELECT *, (stats_day - lag(stats_day) OVER history)::INTEGER AS days_since,
       views - lag(views) OVER history AS views_gained,
       engagement - lag(engagement) OVER history AS engagement_gained,
       views_gained / days_since AS views_per_day
FROM days
WINDOW history AS (PARTITION BY video_id ORDER BY stats_day)
