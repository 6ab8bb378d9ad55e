WITH latest AS (
  SELECT DISTINCT ON (video_id) * FROM readings WHERE video_id <> ''
  ORDER BY stats_day DESC NULLS LAST, views DESC, likes DESC, comment_count DESC, category_id DESC,
           title DESC NULLS LAST, channel_title DESC NULLS LAST
)
SELECT channel_title, count(*) AS num_videos, sum(views)::BIGINT AS total_views,
       sum(engagement)::BIGINT AS total_engagement, sum(engagement) / sum(views) AS pooled_rate,
       avg(engagement_rate) AS avg_rate, median(views)::DOUBLE AS median_views
FROM latest
WHERE views >= 1000
GROUP BY channel_title
