-- Every record of every delivered file as a list of values; record 1 is the header.
file_records AS (
  SELECT export_id, record_no,
         list_transform(
           regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
         ) AS fields
  FROM (
    SELECT export_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT export_id, regexp_extract_all(csv_text, '(?:[^"\r\n]|"[^"]*")+') AS records FROM video_exports)
  )
),
file_headers AS (
  SELECT export_id, list_transform(fields, lambda name: regexp_replace(name, '^\s+|\s+$', '', 'g')) AS names
  FROM file_records WHERE record_no = 1
),
-- The records of the files that have the required columns, as text.
delivered AS (
  SELECT export_id,
         fields[list_position(names, 'video_id')] AS video_id,
         fields[list_position(names, 'trending_date')] AS trending_date,
         fields[list_position(names, 'title')] AS title,
         fields[list_position(names, 'channel_title')] AS channel_title,
         fields[list_position(names, 'category_id')] AS category_id,
         fields[list_position(names, 'publish_time')] AS publish_time,
         fields[list_position(names, 'tags')] AS tags,
         fields[list_position(names, 'views')] AS views,
         fields[list_position(names, 'likes')] AS likes,
         fields[list_position(names, 'dislikes')] AS dislikes,
         fields[list_position(names, 'comment_count')] AS comment_count,
         fields[list_position(names, 'thumbnail_link')] AS thumbnail_link,
         fields[list_position(names, 'comments_disabled')] AS comments_disabled,
         fields[list_position(names, 'ratings_disabled')] AS ratings_disabled,
         fields[list_position(names, 'video_error_or_removed')] AS video_error_or_removed,
         fields[list_position(names, 'description')] AS description
  FROM file_records JOIN file_headers USING (export_id)
  WHERE record_no > 1 AND list_has_all(names, ['video_id', 'title', 'channel_title'])
)
