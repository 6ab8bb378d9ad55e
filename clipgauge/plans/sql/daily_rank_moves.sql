WITH chart AS (
  SELECT stats_day,
         row_number() OVER (PARTITION BY stats_day ORDER BY max(engagement) DESC, video_id)::INTEGER AS place,
         video_id, max(engagement) AS engagement
  FROM audience
  WHERE video_id <> '' AND stats_day IS NOT NULL
  GROUP BY stats_day, video_id
)
SELECT chart.*, earlier.place AS previous_place, earlier.place - chart.place AS places_gained
FROM chart LEFT JOIN chart earlier ON earlier.video_id = chart.video_id AND earlier.stats_day + 1 = chart.stats_day
WHERE chart.place <= 100
