SELECT DISTINCT ON (video_id, stats_day) video_id, stats_day, views, likes, comment_count, export_id
FROM all_enriched LEFT JOIN video_exports USING (export_id)
WHERE views >= 1000 AND video_id <> '' AND stats_day IS NOT NULL
ORDER BY arrived_at DESC NULLS LAST, export_id DESC, views DESC, likes DESC, comment_count DESC
