WITH both_sources AS (
    SELECT * EXCLUDE (msg_partition, msg_offset), 'topic' AS origin FROM flat_rows
    UNION BY NAME
    SELECT *, 'archive' AS origin FROM archive_readings
)
SELECT * EXCLUDE (origin), CASE WHEN count(*) = 2 THEN 'both' ELSE min(origin) END AS origin
FROM both_sources GROUP BY ALL
