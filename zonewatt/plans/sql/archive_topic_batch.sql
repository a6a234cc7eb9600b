SELECT * EXCLUDE (msg_partition, msg_offset) FROM flat_rows
