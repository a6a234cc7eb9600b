WITH scopes AS (
    SELECT msg_time, 'message' AS scope, members FROM records
    UNION ALL
    SELECT msg_time, 'consumption', try_cast(members['powerConsumptionBreakdown'] AS MAP(VARCHAR, JSON)) FROM records
    UNION ALL
    SELECT msg_time, 'production', try_cast(members['powerProductionBreakdown'] AS MAP(VARCHAR, JSON)) FROM records
)
SELECT scope, m.key AS field_name,
       CASE WHEN m.value IS NULL THEN 'null'
            WHEN json_type(m.value) = 'VARCHAR' THEN 'string'
            WHEN json_type(m.value) IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type(m.value))
            WHEN regexp_full_match(m.value, '-?[0-9]+') AND try_cast(m.value AS INT) IS NOT NULL THEN 'int'
            ELSE 'number' END AS json_kind,
       CASE WHEN scope = 'message' THEN m.key IN (
                'zone', 'datetime', 'updatedAt', 'createdAt', 'powerConsumptionBreakdown',
                'powerProductionBreakdown', 'powerImportBreakdown', 'powerExportBreakdown', 'fossilFreePercentage',
                'renewablePercentage', 'powerConsumptionTotal', 'powerProductionTotal', 'powerImportTotal',
                'powerExportTotal', 'isEstimated', 'estimationMethod', 'GetDataDateTime', 'id', 'zoneid')
            ELSE m.key IN (SELECT fuel FROM fuels) END AS declared,
       count(*) AS n_records, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT *, unnest(map_entries(members)) AS m FROM scopes) GROUP BY 1, 2, 3, 4
