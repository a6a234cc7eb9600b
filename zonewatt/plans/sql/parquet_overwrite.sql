SELECT flat_rows.* EXCLUDE (msg_partition, msg_offset) REPLACE (coalesce(strict_zoneid, 0) AS zoneid)
FROM flat_rows JOIN parsed_messages USING (msg_partition, msg_offset)
