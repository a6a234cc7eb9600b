WITH last_of_kind AS (
    SELECT * FROM valid_messages WHERE powerConsumptionTotal IS NOT NULL
    QUALIFY poll_order = max(poll_order) OVER (PARTITION BY zone, snapshot_time, isEstimated)
), errors AS (
    SELECT zone, e.estimationMethod AS method, e.consumption_total::BIGINT - m.consumption_total AS mw
    FROM last_of_kind e JOIN last_of_kind m USING (zone, snapshot_time)
    WHERE e.isEstimated AND NOT m.isEstimated
)
SELECT zone, method, count(*) AS n_pairs, avg(mw) AS bias_mw, avg(abs(mw)) AS mean_abs_error_mw,
       max(abs(mw)) AS max_abs_error_mw
FROM errors GROUP BY ALL
