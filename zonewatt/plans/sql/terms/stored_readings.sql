-- The keyed table, with the poll time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(getdatadatetime)) AS getdatadatetime) FROM live_readings
