SELECT zone, poll_day, count(*) AS n_hours, max(consumption_total) AS peak_mw,
       first(hour_start ORDER BY consumption_total DESC, hour_start) AS peak_hour, min(consumption_total) AS base_mw,
       avg(consumption_total) / max(consumption_total) AS load_factor
FROM hourly_load GROUP BY ALL
