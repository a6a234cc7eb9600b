-- Each record's 28 columns, with null numbers as 0.
SELECT msg_partition, msg_offset, id, coalesce(zoneid, 0) AS zoneid, zone, getdatadatetime,
       coalesce(COLUMNS('^(cons|prod)_|_total$'), 0)
FROM unfilled_rows
