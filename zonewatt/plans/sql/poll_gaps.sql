SELECT zone, lag(getdatadatetime) OVER (PARTITION BY zone ORDER BY getdatadatetime) AS gap_start,
       getdatadatetime AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM usable_readings QUALIFY gap_end > gap_start + INTERVAL 2 HOUR
