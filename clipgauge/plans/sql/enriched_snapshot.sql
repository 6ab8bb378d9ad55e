SELECT * EXCLUDE (stats_day, keywords) FROM audience
