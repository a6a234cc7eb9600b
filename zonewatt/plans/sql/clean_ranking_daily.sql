WITH ranked AS (
    SELECT poll_day, zone, 100 * sum(renewable_used) / sum(all_used) AS renewable_pct,
           (row_number() OVER (PARTITION BY poll_day ORDER BY renewable_pct DESC, zone))::INT AS place
    FROM usable_readings GROUP BY poll_day, zone HAVING sum(all_used) > 0
)
SELECT today.poll_day, today.place, today.zone, today.renewable_pct, earlier.place AS previous_place
FROM ranked today LEFT JOIN ranked earlier ON earlier.zone = today.zone AND earlier.poll_day = today.poll_day - 1
WHERE today.place <= 10
