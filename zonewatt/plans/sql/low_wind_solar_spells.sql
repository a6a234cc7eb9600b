WITH low AS (
    SELECT * FROM hourly_readings WHERE all_made > 0
    QUALIFY 2 * wind_solar_made * count(*) OVER (PARTITION BY zone) < sum(wind_solar_made) OVER (PARTITION BY zone)
), spells AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY zone ORDER BY hour_start)) AS spell FROM low
)
SELECT zone, min(hour_start) AS spell_start, count(*) AS n_hours, avg(wind_solar_made) AS avg_output_mw,
       avg(fossil_made) AS avg_fossil_mw
FROM spells GROUP BY zone, spell HAVING count(*) >= 3
