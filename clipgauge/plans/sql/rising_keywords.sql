WITH weekly AS (
  SELECT date_trunc('week', stats_day)::DATE AS week_start, token, count(*) AS freq
  FROM (SELECT stats_day, unnest(keywords) AS token FROM audience WHERE stats_day IS NOT NULL)
  GROUP BY ALL
),
gains AS (
  SELECT weekly.*, coalesce(earlier.freq, 0) AS previous_freq, weekly.freq - previous_freq AS gain
  FROM weekly LEFT JOIN weekly earlier ON earlier.token = weekly.token AND earlier.week_start + 7 = weekly.week_start
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, token)::INTEGER AS place,
       token, freq, previous_freq, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
