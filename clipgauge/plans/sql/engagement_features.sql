SELECT video_id, trending_date, views, engagement, engagement_rate, publish_hour, publish_day, category_name
FROM readings
