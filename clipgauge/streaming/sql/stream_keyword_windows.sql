WITH occurrences AS (
  SELECT stats_day - unnest(range(7))::INTEGER AS window_start, token
  FROM (SELECT stats_day, unnest(keywords) AS token FROM audience WHERE stats_day IS NOT NULL)
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, token)::INTEGER AS place,
       token, count(*) AS freq
FROM occurrences
GROUP BY window_start, token
QUALIFY place <= 20
