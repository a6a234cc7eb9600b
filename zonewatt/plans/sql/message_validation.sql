SELECT msg_partition, msg_offset, verdict, id, zone, octet_length(msg_value)::INT AS value_bytes
FROM checked_messages
