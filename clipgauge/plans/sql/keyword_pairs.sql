WITH uses AS (
  SELECT title, token, count(*) OVER (PARTITION BY token) AS titles
  FROM (SELECT DISTINCT title, unnest(keywords) AS token FROM audience)
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS num_titles,
       count(*) * (SELECT count(DISTINCT title) FROM audience) / (a.titles * b.titles) AS lift
FROM uses a JOIN uses b ON a.title = b.title AND a.token < b.token
GROUP BY a.token, b.token, a.titles, b.titles
HAVING count(*) >= 3
