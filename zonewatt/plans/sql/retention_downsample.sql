WITH aged AS (SELECT *, poll_day >= max(poll_day) OVER () - 6 AS recent FROM usable_readings)
SELECT if(recent, 'raw', 'hourly') AS tier, zone,
       if(recent, getdatadatetime, date_trunc('hour', getdatadatetime)) AS period_start, if(recent, id, NULL) AS id,
       count(*) AS n_readings, avg(consumption_total) AS consumption_mw, avg(production_total) AS production_mw,
       avg(import_total) AS import_mw, avg(export_total) AS export_mw
FROM aged GROUP BY ALL
