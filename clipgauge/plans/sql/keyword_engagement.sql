SELECT token, count(DISTINCT nullif(video_id, '')) AS num_videos, count(*) AS num_records,
       avg(engagement_rate) AS avg_rate, avg_rate / (SELECT nullif(avg(engagement_rate), 0) FROM audience) AS lift
FROM (SELECT video_id, engagement_rate, unnest(list_distinct(keywords)) AS token FROM audience)
GROUP BY token
HAVING num_videos >= 5
