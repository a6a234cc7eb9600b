SELECT msg_partition, msg_offset, COLUMNS('^cons_') FROM unfilled_rows
