SELECT id, zoneid::BIGINT AS zoneid FROM stored_readings
