-- Both sources of statistics, cleaned; export_id is null for the rows of video_stats.
all_cleaned AS NOT MATERIALIZED (
  SELECT * REPLACE (
    coalesce(TRY_CAST(regexp_extract(category_id, '^([0-9]+)\r?\n?$', 1) AS INTEGER), 0) AS category_id,
    coalesce(TRY_CAST(regexp_extract(views, '^([0-9]+)\r?\n?$', 1) AS BIGINT), 0) AS views,
    coalesce(TRY_CAST(regexp_extract(likes, '^([0-9]+)\r?\n?$', 1) AS BIGINT), 0) AS likes,
    coalesce(TRY_CAST(regexp_extract(dislikes, '^([0-9]+)\r?\n?$', 1) AS BIGINT), 0) AS dislikes,
    coalesce(TRY_CAST(regexp_extract(comment_count, '^([0-9]+)\r?\n?$', 1) AS BIGINT), 0) AS comment_count,
    TRY_CAST(regexp_extract(publish_time, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AS TIMESTAMP)
      AS publish_time,
    coalesce(comments_disabled, 'False') AS comments_disabled,
    coalesce(ratings_disabled, 'False') AS ratings_disabled,
    coalesce(video_error_or_removed, 'False') AS video_error_or_removed
  )
  FROM (SELECT NULL::BIGINT AS export_id, * FROM video_stats UNION ALL BY NAME SELECT * FROM delivered)
),
all_enriched AS NOT MATERIALIZED (
  SELECT *,
         likes + comment_count AS engagement,
         CASE WHEN views > 0 THEN (likes + comment_count) / views ELSE 0 END AS engagement_rate,
         hour(publish_time)::INTEGER AS publish_hour,
         strftime(publish_time, '%a') AS publish_day,
         -- Category numbers and their names.
         CASE category_id
           WHEN 1 THEN 'Film & Animation' WHEN 2 THEN 'Autos & Vehicles' WHEN 10 THEN 'Music'
           WHEN 15 THEN 'Pets & Animals' WHEN 17 THEN 'Sports' WHEN 19 THEN 'Travel & Events'
           WHEN 20 THEN 'Gaming' WHEN 22 THEN 'People & Blogs' WHEN 23 THEN 'Comedy'
           WHEN 24 THEN 'Entertainment' WHEN 25 THEN 'News & Politics' WHEN 26 THEN 'Howto & Style'
           WHEN 27 THEN 'Education' WHEN 28 THEN 'Science & Technology'
           WHEN 29 THEN 'Nonprofits & Activism' WHEN 43 THEN 'Shows' ELSE 'Other'
         END AS category_name,
         TRY_CAST(regexp_extract(trending_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS stats_day,
         list_transform(regexp_extract_all(title, '[A-Za-z0-9]{2,}'), lambda token: lower(token)) AS keywords
  FROM all_cleaned
),
readings AS (SELECT * EXCLUDE (export_id) FROM all_enriched WHERE export_id IS NULL),
audience AS (SELECT * FROM readings WHERE views >= 1000),
delivered_audience AS (SELECT * FROM all_enriched WHERE export_id IS NOT NULL AND views >= 1000),
actions AS (SELECT DISTINCT * FROM viewer_actions)
