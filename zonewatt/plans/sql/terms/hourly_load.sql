-- The hourly readings with a positive consumption.
SELECT * FROM hourly_readings WHERE consumption_total > 0
