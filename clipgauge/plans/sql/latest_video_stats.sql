SELECT video_id, min(stats_day) OVER (PARTITION BY video_id) AS first_day, stats_day AS last_day,
       title, channel_title, category_id, views, likes, comment_count,
       count(*) OVER (PARTITION BY video_id) AS num_records
FROM readings
WHERE video_id <> ''
QUALIFY row_number() OVER (
  PARTITION BY video_id
  ORDER BY stats_day DESC NULLS LAST, views DESC, likes DESC, comment_count DESC, category_id DESC,
           title DESC NULLS LAST, channel_title DESC NULLS LAST
) = 1
