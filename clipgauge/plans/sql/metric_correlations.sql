WITH metrics(n, name) AS (VALUES (1, 'comment_count'), (2, 'dislikes'), (3, 'likes'), (4, 'views')),
observations AS (
  SELECT category_id, a.name AS metric_a, b.name AS metric_b, counters[a.n] AS x, counters[b.n] AS y
  FROM (SELECT category_id, [comment_count, dislikes, likes, views] AS counters, unnest([1, 2, 3]) AS n FROM audience)
  JOIN metrics a USING (n) JOIN metrics b ON a.n < b.n
)
SELECT category_id, metric_a, metric_b, count(*) AS num_records,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM observations
GROUP BY ALL
