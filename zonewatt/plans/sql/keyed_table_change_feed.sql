WITH applied AS (
    SELECT msg_partition, msg_offset, msg_time, id,
           struct_pack(id, zoneid, zone, getdatadatetime, *COLUMNS('^(cons|prod)_|_total$')) AS new_row
    FROM valid_messages
), starting AS (
    SELECT id, struct_pack(id, zoneid, zone, getdatadatetime, *COLUMNS('^(cons|prod)_|_total$')) AS stored_row
    FROM stored_readings
), steps AS (
    SELECT *,
           coalesce(lag(new_row) OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset), stored_row)
               AS old_row
    FROM applied LEFT JOIN starting USING (id)
    QUALIFY old_row IS DISTINCT FROM new_row
)
SELECT msg_partition, msg_offset, msg_time,
       if(old_row IS NULL, 'insert', 'update_after') AS change_type, unnest(new_row)
FROM steps
UNION ALL
SELECT msg_partition, msg_offset, msg_time, 'update_before', unnest(old_row) FROM steps WHERE old_row IS NOT NULL
