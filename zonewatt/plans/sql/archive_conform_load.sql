SELECT id, zoneid::BIGINT AS zoneid, zone, getdatadatetime, COLUMNS('^(cons|prod)_|_total$')::BIGINT
FROM typed_archive
