WITH drawn AS (
  SELECT *, ('0x' || md5('42:' || user_id || ':' || item_id)[:8])::BIGINT / 4294967296 < 0.8 AS is_training
  FROM video_ratings
)
SELECT user_id, item_id, rating, if(is_training, 'train', 'test') AS split_name,
       NOT (bool_or(is_training) OVER (PARTITION BY user_id) AND bool_or(is_training) OVER (PARTITION BY item_id))
         AS is_cold
FROM drawn
