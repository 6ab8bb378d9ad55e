WITH filed AS (
  SELECT video_id, category_id
  FROM readings
  WHERE video_id <> '' AND category_id <> 0
  GROUP BY video_id, category_id
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, category_id) = 1
),
watched AS (
  SELECT user_id, coalesce(category_id, 0) AS category_id, count(*) AS num_watches
  FROM actions LEFT JOIN filed USING (video_id)
  WHERE action_type = 'watch' AND user_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT user_id, category_id, coalesce(category_name, 'Other') AS catalogue_name, num_watches,
       num_watches / sum(num_watches) OVER (PARTITION BY user_id) AS watch_share
FROM watched LEFT JOIN video_categories ON category_code = category_id
