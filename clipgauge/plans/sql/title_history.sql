WITH changes AS (
  SELECT video_id, stats_day, max(title) AS day_title
  FROM readings
  WHERE video_id <> '' AND title <> '' AND stats_day IS NOT NULL
  GROUP BY video_id, stats_day
  QUALIFY day_title IS DISTINCT FROM lag(day_title) OVER (PARTITION BY video_id ORDER BY stats_day)
)
SELECT video_id, row_number() OVER history::INTEGER AS version_no, day_title AS title,
       stats_day AS valid_from, lead(stats_day) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY video_id ORDER BY stats_day)
