-- The keyed table after the whole topic has been upserted into it.
SELECT id, zoneid, zone, getdatadatetime, COLUMNS('^(cons|prod)_|_total$') FROM winning_messages
UNION ALL
SELECT * FROM stored_readings ANTI JOIN winning_messages USING (id)
