SELECT msg_partition, msg_offset, COLUMNS('^prod_') FROM unfilled_rows
