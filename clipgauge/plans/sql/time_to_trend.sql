WITH firsts AS (
  SELECT DISTINCT ON (video_id) category_id, stats_day - publish_time::DATE AS wait
  FROM readings
  WHERE video_id <> '' AND stats_day IS NOT NULL AND publish_time IS NOT NULL
  ORDER BY stats_day, publish_time, category_id DESC
)
SELECT category_id, count(*) AS num_videos, count(*) FILTER (wait < 0) AS negative_waits, avg(wait) AS avg_days,
       quantile_cont(wait, 0.5) AS median_days, quantile_cont(wait, 0.9) AS p90_days
FROM firsts
GROUP BY category_id
