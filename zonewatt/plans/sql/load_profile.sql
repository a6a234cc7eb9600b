SELECT zone, isodow(hour_start) >= 6 AS is_weekend, hour(hour_start)::INT AS hour_of_day, count(*) AS n_hours,
       avg(consumption_total) AS avg_mw, median(consumption_total::DOUBLE) AS median_mw,
       avg(consumption_total) / any_value(zone_mean) AS relative_load
FROM (SELECT *, avg(consumption_total) OVER (PARTITION BY zone) AS zone_mean FROM hourly_load) GROUP BY ALL
