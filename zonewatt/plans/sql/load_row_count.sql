SELECT count(*) AS n_reported, count(*) AS n_stored FROM stored_readings
