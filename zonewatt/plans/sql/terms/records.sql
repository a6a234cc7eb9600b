-- The topic's records, with the time in UTC and the value's members if it is a JSON object.
SELECT make_timestamp(epoch_us(msg_time)) AS msg_time, msg_partition, msg_offset, msg_key, msg_value,
       try(decode(msg_value)::JSON::MAP(VARCHAR, JSON)) AS members
FROM topic_records
