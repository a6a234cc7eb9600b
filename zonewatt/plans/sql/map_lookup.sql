WITH sides AS (
    SELECT 'consumption' AS side, powerConsumptionBreakdown AS mw FROM parsed_messages
    UNION ALL
    SELECT 'production', powerProductionBreakdown FROM parsed_messages
)
SELECT side, fuel, count(mw[fuel]) AS n_found, sum(mw[fuel])::BIGINT AS sum_mw
FROM (SELECT *, unnest((SELECT list(fuel) FROM fuels)) AS fuel FROM sides) GROUP BY ALL
