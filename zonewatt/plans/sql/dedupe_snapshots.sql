SELECT snapshot_time, id, zoneid, zone, getdatadatetime, COLUMNS('^(cons|prod)_|_total$'),
       isEstimated AS is_estimated, n_polls
FROM snapshots
JOIN (SELECT zone, snapshot_time, count(DISTINCT id) AS n_polls FROM valid_messages GROUP BY ALL)
    USING (zone, snapshot_time)
