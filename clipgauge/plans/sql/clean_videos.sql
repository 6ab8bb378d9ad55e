SELECT * EXCLUDE (export_id) FROM all_cleaned WHERE export_id IS NULL
