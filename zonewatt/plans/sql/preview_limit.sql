SELECT * FROM archive_readings ORDER BY ALL NULLS LAST LIMIT 20
