SELECT video_id, title, channel_title, views, likes, comment_count, engagement, engagement_rate
FROM audience
ORDER BY engagement DESC, video_id NULLS FIRST, views, likes, title NULLS FIRST, channel_title NULLS FIRST
LIMIT 100
