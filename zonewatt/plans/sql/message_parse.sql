SELECT * EXCLUDE (msg_time, msg_value, is_object, mismatch, strict_zoneid) REPLACE (strict_zoneid AS zoneid)
FROM parsed_messages
