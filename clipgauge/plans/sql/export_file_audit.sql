WITH sizes AS (
  SELECT export_id, count(*) - 1 AS num_records,
         count(*) FILTER (len(fields) < len(names)) AS short_records,
         count(*) FILTER (len(fields) > len(names)) AS long_records
  FROM file_records JOIN file_headers USING (export_id)
  GROUP BY export_id
)
SELECT export_id,
       CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN list_has_all(names, ['video_id', 'title', 'channel_title']) THEN 'accepted'
            ELSE 'rejected' END AS status,
       CASE WHEN csv_text <> '' THEN coalesce(array_to_string(list_filter(
         ['category_id', 'channel_title', 'comment_count', 'comments_disabled', 'description', 'dislikes', 'likes',
          'publish_time', 'ratings_disabled', 'tags', 'thumbnail_link', 'title', 'trending_date',
          'video_error_or_removed', 'video_id', 'views'],
         lambda name: list_position(names, name) IS NULL), ','), '') END AS missing_columns,
       coalesce(num_records, 0) AS num_records,
       coalesce(short_records, 0) AS short_records,
       coalesce(long_records, 0) AS long_records,
       CASE WHEN csv_text <> '' THEN nullif(min(export_id) OVER (PARTITION BY csv_text), export_id) END AS copy_of
FROM video_exports LEFT JOIN file_headers USING (export_id) LEFT JOIN sizes USING (export_id)
