SELECT DISTINCT category_id, readings.category_name, coalesce(listed.category_name, 'Other') AS catalogue_name
FROM readings LEFT JOIN video_categories listed ON category_code = category_id
