SELECT msg_partition, msg_offset, id, zoneid, zone, getdatadatetime FROM unfilled_rows
