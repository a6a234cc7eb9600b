SELECT zone, message FROM encoded_readings
