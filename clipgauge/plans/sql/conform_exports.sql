SELECT * FROM all_cleaned WHERE export_id IS NOT NULL
