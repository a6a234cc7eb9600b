SELECT request_id, zone, registered_id FROM calls LEFT JOIN registered_ids USING (zone)
