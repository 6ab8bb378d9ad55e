SELECT lower(comments_disabled) = 'true' AS comments_off, lower(ratings_disabled) = 'true' AS ratings_off,
       lower(video_error_or_removed) = 'true' AS removed,
       count(*) AS num_records, sum(views)::BIGINT AS total_views, avg(engagement_rate) AS avg_rate,
       sum(dislikes) / nullif(sum(likes + dislikes), 0) AS dislike_share
FROM audience
GROUP BY ALL
