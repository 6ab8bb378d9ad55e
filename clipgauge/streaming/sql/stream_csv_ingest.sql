SELECT file_name, video_id, trending_date, title, channel_title, views, engagement, engagement_rate, publish_hour
FROM delivered_audience
JOIN (SELECT DISTINCT ON (file_name) file_name, export_id FROM video_exports ORDER BY arrived_at, export_id)
  USING (export_id)
