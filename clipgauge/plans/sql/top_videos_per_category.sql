WITH peaks AS (
  SELECT category_id, video_id, max(engagement) AS peak_engagement FROM audience WHERE video_id <> '' GROUP BY ALL
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY peak_engagement DESC, video_id)::INTEGER AS place,
       coalesce(category_name, 'Other') AS catalogue_name, video_id, peak_engagement
FROM peaks LEFT JOIN video_categories ON category_code = category_id
QUALIFY place <= 10
