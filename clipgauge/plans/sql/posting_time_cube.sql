SELECT grouping(category_id, publish_day, publish_hour)::INTEGER AS rolled_up,
       category_id, publish_day, publish_hour,
       count(*) AS num_records, sum(views)::BIGINT AS total_views, avg(engagement_rate) AS avg_rate
FROM audience
GROUP BY CUBE (category_id, publish_day, publish_hour)
HAVING count(*) > 0
