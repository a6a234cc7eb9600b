WITH kinds AS (
    SELECT *, unnest(['renewable', 'nuclear', 'fossil', 'unknown']) AS source_kind,
           unnest([renewable_made, prod_nuclear, fossil_made, prod_unknown]) AS mwh
    FROM hourly_readings
)
SELECT zone, poll_day, source_kind, sum(mwh)::BIGINT AS energy_mwh, count(DISTINCT id) AS n_zone_hours
FROM kinds GROUP BY CUBE (zone, poll_day, source_kind) HAVING count(*) > 0
