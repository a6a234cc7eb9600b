WITH variants AS (
    SELECT *, count(*) AS n_copies FROM typed_archive ANTI JOIN stored_readings USING (id)
    WHERE id IS NOT NULL AND trim(zone, ' ') <> '' AND getdatadatetime IS NOT NULL GROUP BY ALL
)
SELECT 'inserted' AS action, n_copies, * EXCLUDE (n_copies) FROM variants QUALIFY count(*) OVER (PARTITION BY id) = 1
UNION ALL BY NAME
SELECT 'conflict' AS action, sum(n_copies)::BIGINT AS n_copies, id FROM variants GROUP BY id HAVING count(*) > 1
