WITH days AS (
  SELECT export_id, video_id, stats_day, max(views) AS views
  FROM all_enriched
  WHERE views >= 1000 AND video_id <> '' AND stats_day IS NOT NULL
  GROUP BY ALL
)
SELECT export_id, min(stats_day) AS first_day, max(stats_day) AS last_day,
       (arrived_at::DATE - last_day)::INTEGER AS days_late,
       count(*) FILTER (known IS NULL) AS added, count(*) FILTER (views = known) AS confirmed,
       count(*) FILTER (views > known) AS raised, count(*) FILTER (views < known) AS lowered
FROM days
JOIN video_exports USING (export_id)
LEFT JOIN (SELECT video_id, stats_day, views AS known FROM days WHERE export_id IS NULL) USING (video_id, stats_day)
GROUP BY export_id, arrived_at
