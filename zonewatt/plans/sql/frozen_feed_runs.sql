WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY getdatadatetime, id)
              - row_number() OVER (PARTITION BY zone, measures ORDER BY getdatadatetime, id) AS run
    FROM (SELECT *, list_value(*COLUMNS('^(cons|prod)_|_total$')) AS measures FROM usable_readings)
)
SELECT zone, first(id ORDER BY getdatadatetime, id) AS first_id, min(getdatadatetime) AS run_start,
       max(getdatadatetime) AS run_end, count(*) AS n_readings, any_value(consumption_total) AS consumption_total
FROM numbered GROUP BY zone, measures, run HAVING run_end >= run_start + INTERVAL 2 HOUR
