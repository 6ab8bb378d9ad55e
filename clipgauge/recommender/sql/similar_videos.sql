WITH fans AS (
  SELECT *, count(*) OVER (PARTITION BY item_id) AS fan_count
  FROM (SELECT DISTINCT user_id, item_id FROM video_ratings WHERE rating >= 4)
),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_fans,
         count(*) / sqrt(a.fan_count * b.fan_count) AS similarity
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id, a.fan_count, b.fan_count
  HAVING count(*) >= 3
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INTEGER AS place,
       similar_item_id, common_fans, similarity
FROM pairs
QUALIFY place <= 10
