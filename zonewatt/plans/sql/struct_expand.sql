SELECT * EXCLUDE (msg_time, msg_value, is_object, mismatch, strict_zoneid) FROM parsed_messages
