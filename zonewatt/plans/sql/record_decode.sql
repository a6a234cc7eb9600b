SELECT msg_partition, msg_offset, try(decode(msg_key)) AS key, try(decode(msg_value)) AS value FROM records
