WITH quartiles AS (
  SELECT category_id, quantile_cont(engagement_rate, 0.25) AS q1, quantile_cont(engagement_rate, 0.75) AS q3
  FROM audience
  GROUP BY category_id
)
SELECT video_id, trending_date, channel_title, category_id, engagement_rate, q3 + 3 * (q3 - q1) AS upper_fence
FROM audience JOIN quartiles USING (category_id)
WHERE engagement_rate - upper_fence > 1e-12
