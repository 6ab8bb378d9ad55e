SELECT publish_hour, avg(engagement_rate) AS avg_rate
FROM audience
GROUP BY publish_hour
ORDER BY avg_rate DESC, publish_hour NULLS FIRST
