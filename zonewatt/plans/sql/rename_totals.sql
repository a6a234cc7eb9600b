SELECT msg_partition, msg_offset, COLUMNS('_total$') FROM unfilled_rows
