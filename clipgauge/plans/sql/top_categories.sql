SELECT category_name, avg(engagement_rate) AS avg_engagement_rate, sum(views)::BIGINT AS total_views,
       count(*) AS num_records
FROM audience
GROUP BY category_name
ORDER BY avg_engagement_rate DESC, category_name
