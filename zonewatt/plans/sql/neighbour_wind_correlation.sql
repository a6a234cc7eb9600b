WITH pairs AS (
    SELECT DISTINCT least(zone, neighbour) AS zone_a, greatest(zone, neighbour) AS zone_b
    FROM snapshot_entries WHERE zone <> neighbour
), winds AS (
    SELECT zone, snapshot_time, powerProductionBreakdown['wind'] AS mw FROM snapshots WHERE mw IS NOT NULL
)
SELECT zone_a, zone_b, count(*) AS n_times,
       CASE WHEN count(DISTINCT a.mw) > 1 AND count(DISTINCT b.mw) > 1 THEN corr(a.mw, b.mw) END AS correlation
FROM pairs JOIN winds a ON a.zone = zone_a JOIN winds b ON b.zone = zone_b AND b.snapshot_time = a.snapshot_time
GROUP BY ALL HAVING count(*) >= 12
