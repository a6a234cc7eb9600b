-- Each record's 19 fields. A field of the wrong type is null and sets mismatch.
WITH typed AS (
    SELECT *,
           map_from_entries([
               (m.key, try_cast(m.value::VARCHAR AS INT))
               FOR m IN map_entries(members) IF regexp_full_match(m.value, '-?[0-9]+')
           ]) AS ints,
           map_from_entries([
               (m.key, try(m.value::MAP(VARCHAR, INT)))
               FOR m IN map_entries(members)
               IF len([v FOR v IN map_values(try_cast(m.value AS MAP(VARCHAR, JSON)))
                       IF NOT regexp_full_match(v, '-?[0-9]+')]) = 0
           ]) AS maps
    FROM records
)
SELECT msg_time, msg_partition, msg_offset, msg_value, members IS NOT NULL AS is_object,
       len([f FOR f IN ['fossilFreePercentage', 'renewablePercentage', 'powerConsumptionTotal',
                        'powerProductionTotal', 'powerImportTotal', 'powerExportTotal']
            IF members[f] IS NOT NULL AND ints[f] IS NULL]) > 0
       OR len([f FOR f IN ['powerConsumptionBreakdown', 'powerProductionBreakdown',
                           'powerImportBreakdown', 'powerExportBreakdown']
               IF members[f] IS NOT NULL AND maps[f] IS NULL]) > 0
       OR coalesce(json_type(members['isEstimated']) <> 'BOOLEAN', false) AS mismatch,
       ints['zoneid'] AS strict_zoneid,
       members['zone'] ->> '$' AS zone,
       members['datetime'] ->> '$' AS datetime,
       members['updatedAt'] ->> '$' AS updatedAt,
       members['createdAt'] ->> '$' AS createdAt,
       maps['powerConsumptionBreakdown'] AS powerConsumptionBreakdown,
       maps['powerProductionBreakdown'] AS powerProductionBreakdown,
       maps['powerImportBreakdown'] AS powerImportBreakdown,
       maps['powerExportBreakdown'] AS powerExportBreakdown,
       ints['fossilFreePercentage'] AS fossilFreePercentage,
       ints['renewablePercentage'] AS renewablePercentage,
       ints['powerConsumptionTotal'] AS powerConsumptionTotal,
       ints['powerProductionTotal'] AS powerProductionTotal,
       ints['powerImportTotal'] AS powerImportTotal,
       ints['powerExportTotal'] AS powerExportTotal,
       CASE members['isEstimated']::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS isEstimated,
       members['estimationMethod'] ->> '$' AS estimationMethod,
       members['GetDataDateTime'] ->> '$' AS GetDataDateTime,
       members['id'] ->> '$' AS id,
       try_cast(nullif(regexp_extract(members['zoneid'] ->> '$', '^-?[0-9]+$'), '') AS INT) AS zoneid
FROM typed
