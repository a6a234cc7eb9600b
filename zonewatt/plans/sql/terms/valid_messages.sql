-- The valid records as typed readings, beside their other fields. poll_order ranks them as they were polled.
SELECT lower(f.id) AS id, f.zoneid, f.zone, c.poll_time AS getdatadatetime,
       f.* EXCLUDE (id, zoneid, zone, getdatadatetime),
       c.* EXCLUDE (id, zoneid, zone, GetDataDateTime, msg_partition, msg_offset, msg_value),
       row_number() OVER (ORDER BY c.poll_time, lower(f.id), msg_time, msg_partition, msg_offset) AS poll_order
FROM flat_rows f JOIN checked_messages c USING (msg_partition, msg_offset)
WHERE verdict = 'valid'
