WITH RECURSIVE reached (snapshot_time, zone, source_zone, hops) USING KEY (snapshot_time, zone) AS (
    SELECT snapshot_time, zone, zone, 0 FROM snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_time ORDER BY production_total DESC, zone) = 1
    UNION ALL
    SELECT DISTINCT flow.snapshot_time, flow.zone, source_zone, hops + 1
    FROM reached
    JOIN snapshot_entries flow ON flow.snapshot_time = reached.snapshot_time AND flow.neighbour = reached.zone
    ANTI JOIN recurring.reached known ON known.snapshot_time = flow.snapshot_time AND known.zone = flow.zone
    WHERE direction = 'import' AND mw > 0
)
SELECT * FROM reached
