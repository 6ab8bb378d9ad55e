WITH cells AS (
  SELECT column_name, cell, is_kept
  FROM (SELECT *, TRY_CAST(regexp_extract(views, '^([0-9]+)\r?\n?$', 1) AS BIGINT) >= 1000 AS is_kept FROM video_stats)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    views, likes, dislikes, comment_count, category_id, publish_time,
    comments_disabled, ratings_disabled, video_error_or_removed))
),
judged AS (
  SELECT *, CASE
    WHEN column_name IN ('views', 'likes', 'dislikes', 'comment_count')
      THEN TRY_CAST(regexp_extract(cell, '^([0-9]+)\r?\n?$', 1) AS BIGINT) IS NOT NULL
    WHEN column_name = 'category_id'
      THEN TRY_CAST(regexp_extract(cell, '^([0-9]+)\r?\n?$', 1) AS INTEGER) IS NOT NULL
    WHEN column_name = 'publish_time'
      THEN TRY_CAST(regexp_extract(cell, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP)
        IS NOT NULL
    ELSE coalesce(cell IN ('True', 'False'), false) END AS is_valid
  FROM cells
)
SELECT column_name,
       count(is_valid) FILTER (cell IS NULL) AS null_values,
       count(*) FILTER (is_valid) AS valid_values,
       count(cell) FILTER (NOT is_valid) AS invalid_values,
       count(*) FILTER (is_kept AND NOT is_valid) AS reaching_reports
FROM unnest(['views', 'likes', 'dislikes', 'comment_count', 'category_id', 'publish_time',
             'comments_disabled', 'ratings_disabled', 'video_error_or_removed']) audited(column_name)
LEFT JOIN judged USING (column_name)
GROUP BY column_name
