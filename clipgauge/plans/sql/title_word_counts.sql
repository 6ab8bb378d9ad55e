-- DuckDB lower-cases one character at a time, so the two rules that go further are spelled out.
WITH lowered AS (
  SELECT lower(regexp_replace(replace(title, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS title
  FROM video_stats
),
occurrences AS (SELECT unnest(regexp_extract_all(title, '[\pL\pN_]{2,}')) AS word FROM lowered)
SELECT word, count(*) AS freq FROM occurrences GROUP BY word
