SELECT msg_time, msg_partition, msg_offset, hex(msg_key) AS msg_key, hex(msg_value) AS msg_value FROM records
