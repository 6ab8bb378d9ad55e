SELECT * EXCLUDE (export_id)
FROM all_cleaned
WHERE export_id IS NULL AND ('0x' || md5('42:' || video_id)[:8])::BIGINT / 4294967296 < 0.01
