SELECT token, count(*) AS freq
FROM (SELECT unnest(keywords) AS token FROM audience)
GROUP BY token
ORDER BY freq DESC, token
