SELECT channel_title, publish_hour, avg(engagement_rate) AS hour_rate, count(*) AS hour_records,
       sum(sum(engagement_rate)) OVER channel / sum(count(*)) OVER channel AS channel_rate,
       count(*) OVER channel::INTEGER AS hours_used
FROM audience
WHERE channel_title IS NOT NULL AND publish_time IS NOT NULL
GROUP BY channel_title, publish_hour
WINDOW channel AS (PARTITION BY channel_title)
QUALIFY row_number() OVER (PARTITION BY channel_title ORDER BY round(hour_rate, 9) DESC, publish_hour) = 1
