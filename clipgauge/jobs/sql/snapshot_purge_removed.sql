WITH marked AS (
  SELECT *, bool_or(coalesce(video_id, '') <> '' AND lower(video_error_or_removed) = 'true')
              OVER (PARTITION BY video_id) AS is_removed
  FROM readings
)
SELECT date_trunc('month', stats_day)::DATE AS stats_month, count(*) FILTER (is_removed) AS rows_deleted,
       count(*) FILTER (NOT is_removed) AS rows_left,
       coalesce(sum(views) FILTER (NOT is_removed), 0)::BIGINT AS views_left
FROM marked
WHERE views >= 1000
GROUP BY ALL
