-- Each registry entry that names a zone, with the newest call for that zone.
SELECT r.headers.zone AS zone, r.id AS zoneid, newest.* EXCLUDE (zone)
FROM zone_registry r
LEFT JOIN (
    SELECT * FROM calls QUALIFY row_number() OVER (PARTITION BY zone ORDER BY fetched_at DESC, request_id DESC) = 1
) newest ON newest.zone = r.headers.zone
WHERE r.headers.zone IS NOT NULL
