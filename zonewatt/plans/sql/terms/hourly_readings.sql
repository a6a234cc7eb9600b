-- Each zone's newest usable reading in each hour.
SELECT *, date_trunc('hour', getdatadatetime) AS hour_start FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY zone, hour_start ORDER BY getdatadatetime DESC, id DESC) = 1
