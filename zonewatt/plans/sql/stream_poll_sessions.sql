WITH times AS (
    SELECT zone, getdatadatetime AS polled, count(*) AS n,
           polled > lag(polled) OVER (PARTITION BY zone ORDER BY polled) + INTERVAL 2 HOUR AS starts
    FROM valid_messages GROUP BY zone, polled
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY zone ORDER BY polled) AS session_no FROM times
)
SELECT zone, min(polled) AS session_start, max(polled) AS session_end, sum(n)::BIGINT AS n_messages
FROM numbered GROUP BY zone, session_no
