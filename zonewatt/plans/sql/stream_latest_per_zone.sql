SELECT id, zoneid, zone, getdatadatetime, COLUMNS('^(cons|prod)_|_total$'), registered_id
FROM valid_messages LEFT JOIN registered_ids USING (zone)
QUALIFY poll_order = max(poll_order) OVER (PARTITION BY zone)
