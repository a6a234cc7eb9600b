WITH residuals AS (SELECT zone, hour_start, consumption_total - wind_solar_made AS mw FROM hourly_load),
ramps AS (
    SELECT later.zone, later.hour_start, later.mw AS residual_mw, later.mw - earlier.mw AS ramp_mw
    FROM residuals later
    JOIN residuals earlier ON earlier.zone = later.zone AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
)
SELECT zone, if(ramp_mw > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY zone, direction ORDER BY abs(ramp_mw) DESC, hour_start))::INT AS place,
       hour_start, residual_mw, ramp_mw
FROM ramps WHERE ramp_mw <> 0 QUALIFY place <= 5
