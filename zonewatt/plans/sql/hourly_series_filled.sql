WITH hours AS (
    SELECT zone, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_readings GROUP BY zone
), aged AS (
    SELECT hours.*, id, COLUMNS('_total$'), date_diff('hour', known.hour_start, hours.hour_start) AS age
    FROM hours ASOF JOIN hourly_readings known ON known.zone = hours.zone AND hours.hour_start >= known.hour_start
)
SELECT zone, hour_start, CASE WHEN age = 0 THEN 'observed' WHEN age <= 6 THEN 'carried' ELSE 'missing' END AS status,
       CASE WHEN age <= 6 THEN id END AS source_id, CASE WHEN age <= 6 THEN COLUMNS('_total$') END
FROM aged
