WITH records AS (
  SELECT 'top_categories.csv' AS output_name, category_name AS label, avg(engagement_rate) AS sort_value
  FROM delivered_audience GROUP BY ALL
  UNION ALL
  SELECT 'best_hours.csv', publish_hour::VARCHAR, avg(engagement_rate) FROM delivered_audience GROUP BY ALL
  UNION ALL
  SELECT 'top_videos.csv', video_id, engagement FROM delivered_audience
  UNION ALL
  SELECT 'top_channels.csv', channel_title, sum(engagement) FROM delivered_audience GROUP BY ALL
  UNION ALL
  SELECT 'trending_keywords_overall.csv', token, count(*)
  FROM (SELECT unnest(keywords) AS token FROM delivered_audience) GROUP BY ALL
  UNION ALL
  SELECT 'cleaned.parquet', NULL, count(*) FROM delivered_audience
)
SELECT output_name,
       row_number() OVER (
         PARTITION BY output_name
         ORDER BY sort_value DESC, if(output_name = 'best_hours.csv', lpad(label, 2, '0'), label) NULLS FIRST
       ) AS record_no,
       label, sort_value::DOUBLE AS sort_value
FROM records
QUALIFY record_no <= CASE output_name WHEN 'top_videos.csv' THEN 100 WHEN 'top_channels.csv' THEN 50 ELSE record_no END
