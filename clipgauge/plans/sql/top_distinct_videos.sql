WITH best AS (
  SELECT DISTINCT ON (video_id) * FROM audience WHERE video_id <> ''
  ORDER BY video_id, engagement DESC, views DESC, title DESC NULLS LAST, channel_title DESC NULLS LAST
)
SELECT row_number() OVER (ORDER BY engagement DESC, video_id)::INTEGER AS place,
       video_id, title, channel_title, views, engagement, engagement_rate
FROM best
QUALIFY place <= 100
