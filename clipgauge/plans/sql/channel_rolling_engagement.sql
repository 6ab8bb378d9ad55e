SELECT days.channel_title, days.stats_day, count(*) AS num_records,
       count(DISTINCT nullif(video_id, '')) AS num_videos, avg(engagement_rate) AS avg_rate
FROM (SELECT DISTINCT channel_title, stats_day FROM audience) days
JOIN audience ON audience.channel_title IS NOT DISTINCT FROM days.channel_title
  AND audience.stats_day BETWEEN days.stats_day - 6 AND days.stats_day
GROUP BY ALL
