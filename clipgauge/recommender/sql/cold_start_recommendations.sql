WITH candidates AS (
  SELECT item_id, video_id, (sum(rating) + 10 * (SELECT avg(rating) FROM video_ratings)) / (count(*) + 10) AS score
  FROM video_ratings JOIN video_register USING (item_id)
  GROUP BY item_id, video_id
),
newcomers AS (
  SELECT user_id, coalesce(list(video_id) FILTER (action_type = 'watch'), []) AS watched
  FROM viewers LEFT JOIN viewer_actions USING (user_id) ANTI JOIN video_ratings USING (user_id)
  WHERE user_id IS NOT NULL
  GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INTEGER AS place,
       item_id, video_id, score
FROM newcomers JOIN candidates ON list_position(watched, video_id) IS NULL
QUALIFY place <= 2
