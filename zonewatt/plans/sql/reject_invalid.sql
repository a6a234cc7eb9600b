SELECT msg_time, msg_partition, msg_offset, hex(msg_value) AS msg_value, verdict AS reason
FROM checked_messages WHERE verdict <> 'valid'
