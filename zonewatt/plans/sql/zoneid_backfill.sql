SELECT id, zone, zoneid AS old_zoneid, coalesce(nullif(zoneid, 0), registered_id, zoneid) AS zoneid,
       CASE WHEN zoneid <> 0 THEN 'kept' WHEN registered_id IS NULL THEN 'unresolved' ELSE 'repaired' END AS action
FROM stored_readings LEFT JOIN registered_ids USING (zone)
