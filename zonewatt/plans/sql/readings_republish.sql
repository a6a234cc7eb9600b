SELECT id, coalesce(zoneid, 0) AS zoneid, zone, strftime(getdatadatetime, '%Y-%m-%d %H:%M:%S') AS getdatadatetime,
       coalesce(COLUMNS('^(cons|prod)_|_total$'), 0), zone AS record_key, message
FROM encoded_readings
