SELECT zone, grain, date_trunc(grain, getdatadatetime) AS period_start, count(*) AS n_readings,
       avg(consumption_total) AS avg_consumption, min(consumption_total) AS min_consumption,
       max(consumption_total) AS max_consumption, avg(production_total) AS avg_production,
       min(production_total) AS min_production, max(production_total) AS max_production
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM usable_readings) GROUP BY ALL
