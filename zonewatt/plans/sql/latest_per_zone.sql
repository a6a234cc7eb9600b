SELECT id, zoneid, zone, getdatadatetime, COLUMNS('^(cons|prod)_|_total$') FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY getdatadatetime DESC, id DESC) = 1
