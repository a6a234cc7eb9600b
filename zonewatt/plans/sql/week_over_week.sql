SELECT later.zone, later.poll_day, count(*) AS n_hours, avg(later.consumption_total) AS avg_mw,
       avg(earlier.consumption_total) AS avg_mw_week_before,
       100 * (avg_mw - avg_mw_week_before) / avg_mw_week_before AS change_pct
FROM hourly_load later
JOIN hourly_load earlier ON earlier.zone = later.zone AND earlier.hour_start = later.hour_start - INTERVAL 168 HOUR
GROUP BY later.zone, later.poll_day
