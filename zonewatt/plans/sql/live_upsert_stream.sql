SELECT * FROM upserted_readings
