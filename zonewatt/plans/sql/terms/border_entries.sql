-- Every non-null entry of a valid message's import and export maps.
SELECT zone, snapshot_time, poll_order, direction, entry.key AS neighbour, entry.value AS mw
FROM (SELECT *, 'import' AS direction, unnest(map_entries(powerImportBreakdown)) AS entry FROM valid_messages
      UNION ALL
      SELECT *, 'export', unnest(map_entries(powerExportBreakdown)) FROM valid_messages)
WHERE entry.value IS NOT NULL
