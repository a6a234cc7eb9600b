SELECT * FROM archive_readings
