WITH months AS (
  SELECT category_id, date_trunc('month', publish_time)::DATE AS publish_month, count(*) AS num_records,
         sum(views)::BIGINT AS total_views, avg(engagement_rate) AS avg_rate
  FROM audience
  WHERE publish_time IS NOT NULL
  GROUP BY ALL
)
SELECT months.*, months.avg_rate / nullif(earlier.avg_rate, 0) AS rate_ratio
FROM months LEFT JOIN months earlier
  ON earlier.category_id = months.category_id AND earlier.publish_month + INTERVAL 1 MONTH = months.publish_month
