-- The smallest numeric id that the registry lists for each zone.
SELECT headers.zone AS zone, min(try_cast(id AS INT)) AS registered_id
FROM zone_registry WHERE regexp_full_match(id, '[0-9]{1,9}') GROUP BY ALL
