-- DuckDB lower-cases one character at a time, so the two rules that go further are spelled out.
WITH lowered AS (
  SELECT * REPLACE (lower(regexp_replace(replace(tags, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS tags)
  FROM audience
),
tagged AS (
  SELECT *, unnest(list_distinct(
    list_transform(string_split(tags, '|'), lambda piece: regexp_replace(piece, '^ +| +$', '', 'g'))
  )) AS tag
  FROM lowered
)
SELECT tag, count(*) AS num_records, count(DISTINCT nullif(video_id, '')) AS num_videos,
       count(DISTINCT nullif(channel_title, '')) AS num_channels, avg(engagement_rate) AS avg_rate
FROM tagged
WHERE tag <> ''
GROUP BY tag
