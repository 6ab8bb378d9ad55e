SELECT count(*) AS total_rows, count(*) FILTER (coalesce(title, '') = '') AS bad_titles,
       count(*) FILTER (views >= 1000) AS kept_rows
FROM readings
