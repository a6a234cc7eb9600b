WITH outcomes AS (
    SELECT *, fetched_at::DATE AS call_day,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status IN (401, 403) THEN 'auth_error'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN members IS NULL THEN 'not_object'
                WHEN coalesce(trim(members['zone'] ->> '$', ' '), '') = '' THEN 'no_zone'
                ELSE 'ok' END AS outcome
    FROM calls
)
SELECT zone, call_day, outcome, count(*) AS n_calls,
       count(*) / sum(count(*)) OVER (PARTITION BY zone, call_day) AS share,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM outcomes GROUP BY zone, call_day, outcome
