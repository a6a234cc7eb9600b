WITH cells AS (
    UNPIVOT (SELECT zone, COLUMNS('^(cons|prod)_') FROM usable_readings) ON COLUMNS(* EXCLUDE (zone))
)
SELECT zone, if(name[:4] = 'cons', 'consumption', 'production') AS side, name[6:] AS fuel, avg(value) AS avg_mw,
       sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY zone, name[:4]), 0) AS share
FROM cells GROUP BY zone, name
