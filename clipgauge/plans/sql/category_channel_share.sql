WITH totals AS (
  SELECT category_id, channel_title, sum(engagement)::BIGINT AS total_engagement FROM audience GROUP BY ALL
)
SELECT category_id, channel_title, row_number() OVER ranking::INTEGER AS place, total_engagement,
       total_engagement / nullif(sum(total_engagement) OVER category, 0) AS engagement_share,
       sum(total_engagement) OVER ranking / nullif(sum(total_engagement) OVER category, 0) AS cumulative_share
FROM totals
WINDOW category AS (PARTITION BY category_id),
       ranking AS (PARTITION BY category_id ORDER BY total_engagement DESC, channel_title NULLS FIRST)
