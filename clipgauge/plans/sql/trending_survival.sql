WITH videos AS (
  SELECT first(category_id ORDER BY stats_day, category_id DESC) AS category_id,
         (max(stats_day) - min(stats_day) + 1)::INTEGER AS num_days,
         max(stats_day) < max(max(stats_day)) OVER () AS has_ended
  FROM readings
  WHERE video_id <> '' AND stats_day IS NOT NULL
  GROUP BY video_id
),
lifetimes AS (
  SELECT category_id, num_days,
         (SELECT count(*) FROM videos v WHERE v.category_id = own.category_id AND v.num_days >= own.num_days) AS at_risk,
         count(*) FILTER (has_ended) AS num_ended, count(*) FILTER (NOT has_ended) AS num_still_trending
  FROM videos own
  GROUP BY category_id, num_days
)
SELECT *, product(1 - num_ended / at_risk) OVER (PARTITION BY category_id ORDER BY num_days) AS survival
FROM lifetimes
