SELECT channel_title, sum(views)::BIGINT AS total_views, sum(engagement)::BIGINT AS total_engagement,
       avg(engagement_rate) AS avg_engagement_rate, count(*) AS num_videos
FROM audience
GROUP BY channel_title
