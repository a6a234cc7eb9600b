WITH exports AS (
    SELECT zone AS exporter, neighbour AS importer, snapshot_time, mw::BIGINT AS sent
    FROM snapshot_entries WHERE direction = 'export'
), imports AS (
    SELECT neighbour AS exporter, zone AS importer, snapshot_time, mw::BIGINT AS received
    FROM snapshot_entries WHERE direction = 'import'
)
SELECT exporter, importer, snapshot_time::DATE AS flow_day, count(sent + received) AS n_both,
       count(*) - count(received) AS n_sent_only, count(*) - count(sent) AS n_received_only,
       (sum(sent) FILTER (received IS NOT NULL))::BIGINT AS sent_sum,
       (sum(received) FILTER (sent IS NOT NULL))::BIGINT AS received_sum,
       count(*) FILTER (20 * abs(sent - received) > greatest(100, abs(sent))) AS n_mismatch
FROM exports FULL JOIN imports USING (exporter, importer, snapshot_time) GROUP BY ALL
