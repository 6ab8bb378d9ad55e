SELECT category_id, count(*) AS num_records, sum(views)::BIGINT AS total_views,
       count(*) FILTER (views >= 1000) AS kept_rows, count(*) FILTER (coalesce(title, '') = '') AS bad_titles
FROM readings
GROUP BY category_id
