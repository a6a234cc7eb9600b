WITH new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_readings)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id))))
), old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_rows)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id))))
), changed AS (
    SELECT id, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM new_cells JOIN old_cells USING (id, name)
    WHERE new_cells.cell IS DISTINCT FROM old_cells.cell GROUP BY id
)
SELECT id, 'update' AS action, zone, getdatadatetime, changed_columns FROM stored_readings JOIN changed USING (id)
UNION ALL
SELECT id, 'insert', zone, getdatadatetime, NULL FROM stored_readings ANTI JOIN warehouse_rows USING (id)
UNION ALL
SELECT id, 'delete', zone, getdatadatetime, NULL FROM warehouse_rows ANTI JOIN stored_readings USING (id)
