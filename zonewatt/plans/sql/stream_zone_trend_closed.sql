WITH counted AS (
    SELECT *, date_trunc('hour', getdatadatetime) AS hour_start, max(getdatadatetime) OVER () AS newest
    FROM valid_messages
    WHERE msg_time BETWEEN getdatadatetime - INTERVAL 2 HOUR AND getdatadatetime + INTERVAL 2 HOUR
)
SELECT zone, hour_start, count(*) AS n_readings,
       avg(consumption_total) AS avg_consumption, min(consumption_total) AS min_consumption,
       max(consumption_total) AS max_consumption, avg(production_total) AS avg_production,
       min(production_total) AS min_production, max(production_total) AS max_production
FROM counted WHERE newest >= hour_start + INTERVAL 5 HOUR GROUP BY ALL
