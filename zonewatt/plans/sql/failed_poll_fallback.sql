WITH judged AS (
    SELECT request_id, zone, fetched_at,
           CASE WHEN publishable AND regexp_full_match(members['powerConsumptionTotal'], '-?[0-9]+')
                THEN try_cast(members['powerConsumptionTotal'] AS INT) END AS total
    FROM calls
)
SELECT failed.request_id, failed.zone, failed.fetched_at, good.request_id AS fallback_request_id,
       good.total AS consumption_total,
       (epoch_us(failed.fetched_at) - epoch_us(good.fetched_at)) / 1e6 AS stale_seconds
FROM judged failed
LEFT JOIN judged good ON good.zone = failed.zone AND good.fetched_at <= failed.fetched_at AND good.total IS NOT NULL
WHERE failed.total IS NULL
QUALIFY row_number() OVER (PARTITION BY failed.request_id ORDER BY good.fetched_at DESC, good.request_id DESC) = 1
