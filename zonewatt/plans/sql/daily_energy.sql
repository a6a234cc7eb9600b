WITH polls_by_time AS (
    SELECT * FROM usable_readings QUALIFY id = max(id) OVER (PARTITION BY zone, getdatadatetime)
), held AS (
    SELECT *, least(lead(getdatadatetime, 1, getdatadatetime) OVER (PARTITION BY zone ORDER BY getdatadatetime),
                    getdatadatetime + INTERVAL 2 HOUR) AS held_until
    FROM polls_by_time
), split AS (
    SELECT *, (epoch_us(least(held_until, (energy_day + 1)::TIMESTAMP))
               - epoch_us(greatest(getdatadatetime, energy_day::TIMESTAMP))) / 3.6e9 AS hours
    FROM (SELECT *, unnest([poll_day, poll_day + 1]) AS energy_day FROM held)
)
SELECT zone, energy_day, sum(hours) AS covered_hours, sum(hours * consumption_total) AS consumption_mwh,
       sum(hours * production_total) AS production_mwh, sum(hours * import_total) AS import_mwh,
       sum(hours * export_total) AS export_mwh
FROM split WHERE hours > 0 GROUP BY ALL
