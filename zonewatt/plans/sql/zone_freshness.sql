WITH seen AS (SELECT zone, count(*) AS n, max(getdatadatetime) AS last_poll FROM usable_readings GROUP BY zone),
     listed AS (SELECT DISTINCT headers.zone AS zone FROM zone_registry WHERE trim(headers.zone, ' ') <> '')
SELECT zone, listed.zone IS NOT NULL AS registered, coalesce(n, 0) AS n_readings, last_poll,
       (epoch_us(max(last_poll) OVER ()) - epoch_us(last_poll)) // 1000000 AS age_seconds,
       CASE WHEN n IS NULL THEN 'never_seen' WHEN age_seconds > 3600 THEN 'stale' ELSE 'fresh' END AS status
FROM seen FULL JOIN listed USING (zone)
