-- For each id, the valid message that was published last.
SELECT * FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
