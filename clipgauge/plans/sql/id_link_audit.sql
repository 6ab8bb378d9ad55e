WITH links(link, table_name, column_name, listed_in) AS (
  VALUES (1, 'video_stats', 'video_id', 'video_register'),
         (2, 'viewer_actions', 'user_id', 'viewers'),
         (3, 'viewer_actions', 'video_id', 'video_stats'),
         (4, 'video_ratings', 'user_id', 'viewers'),
         (5, 'video_ratings', 'item_id', 'video_register')
),
uses(link, id, is_listed) AS (
  SELECT 1, video_id, video_id IN (SELECT video_id FROM video_register) FROM video_stats
  UNION ALL
  SELECT 2, user_id::VARCHAR, user_id IN (SELECT user_id FROM viewers) FROM viewer_actions
  UNION ALL
  SELECT 3, video_id, video_id IN (SELECT video_id FROM video_stats) FROM viewer_actions
  UNION ALL
  SELECT 4, user_id::VARCHAR, user_id IN (SELECT user_id FROM viewers) FROM video_ratings
  UNION ALL
  SELECT 5, item_id::VARCHAR, item_id IN (SELECT item_id FROM video_register) FROM video_ratings
)
SELECT table_name, column_name, listed_in, count(uses.link) AS total_rows, total_rows - count(id) AS null_rows,
       count(id) FILTER (is_listed IS NOT TRUE) AS unknown_rows,
       count(DISTINCT id) FILTER (is_listed IS NOT TRUE) AS unknown_ids
FROM links LEFT JOIN uses USING (link)
GROUP BY table_name, column_name, listed_in
