WITH sides AS (
    SELECT zone, 'consumption' AS side, powerConsumptionBreakdown AS mw FROM snapshots
    UNION ALL
    SELECT zone, 'production', powerProductionBreakdown FROM snapshots
)
SELECT zone, side, fuel,
       count(*) FILTER (map_contains(mw, fuel) IS NOT TRUE) AS n_absent,
       count(*) FILTER (map_contains(mw, fuel) AND mw[fuel] IS NULL) AS n_null,
       count(*) FILTER (mw[fuel] = 0) AS n_zero,
       count(*) FILTER (mw[fuel] < 0) AS n_negative,
       count(*) FILTER (mw[fuel] > 0) AS n_positive
FROM (SELECT *, unnest((SELECT list(fuel) FROM fuels)) AS fuel FROM sides) GROUP BY ALL
