SELECT id, zone, getdatadatetime, count(*) OVER last_day AS n_readings,
       avg(consumption_total) OVER last_day AS avg_24h_mw, max(consumption_total) OVER last_day AS max_24h_mw
FROM usable_readings
WINDOW last_day AS (
    PARTITION BY zone ORDER BY epoch_us(getdatadatetime) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
