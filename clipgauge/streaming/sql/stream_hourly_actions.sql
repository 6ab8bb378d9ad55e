SELECT date_trunc('hour', acted_at) AS hour_start, action_type,
       count(*) FILTER (received_at <= acted_at + INTERVAL 2 HOUR) AS on_time_actions,
       count(*) FILTER (received_at > acted_at + INTERVAL 2 HOUR) AS late_actions
FROM actions
WHERE acted_at IS NOT NULL
GROUP BY ALL
