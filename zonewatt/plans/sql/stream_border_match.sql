WITH reports AS (SELECT DISTINCT * EXCLUDE (poll_order) FROM border_entries)
SELECT sent.zone AS exporter, received.zone AS importer, sent.snapshot_time, sent.mw AS sent_mw,
       received.mw AS received_mw, sent.mw::BIGINT - received.mw AS gap_mw
FROM reports sent
JOIN reports received
    ON sent.zone = received.neighbour AND sent.neighbour = received.zone AND sent.snapshot_time = received.snapshot_time
WHERE sent.direction = 'export' AND received.direction = 'import'
  AND abs(gap_mw) > 5 AND 20 * abs(gap_mw) > abs(sent.mw::BIGINT)
