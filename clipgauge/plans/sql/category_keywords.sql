WITH counts AS (
  SELECT category_id, token, count(*) AS freq
  FROM (SELECT category_id, unnest(keywords) AS token FROM audience)
  GROUP BY ALL
),
scored AS (
  SELECT *, freq * ln((SELECT count(DISTINCT category_id) FROM counts) / count(*) OVER (PARTITION BY token)) AS score
  FROM counts
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY round(score, 6) DESC, token)::INTEGER AS place,
       token, freq, score
FROM scored
WHERE score > 0
QUALIFY place <= 10
