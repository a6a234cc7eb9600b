SELECT msg_partition, msg_offset, msg_time::DATE AS publish_day, flat_rows.* EXCLUDE (msg_partition, msg_offset)
FROM flat_rows JOIN records USING (msg_partition, msg_offset)
