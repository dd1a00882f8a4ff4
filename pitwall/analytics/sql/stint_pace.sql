SELECT * EXCLUDE (slope),
       CASE WHEN steady_laps < 2 THEN NULL WHEN abs(slope) <= 1e-6 THEN 0 ELSE slope END
           AS slope_ms_per_lap
FROM (
    SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
           count(*) FILTER (is_steady) AS steady_laps,
           avg(milliseconds) FILTER (is_steady) AS mean_ms,
           regr_slope(milliseconds, lap) FILTER (is_steady) AS slope
    FROM (SELECT *, NOT (lap = 1 OR is_pit_lap OR is_out_lap) AS is_steady FROM ${laps_with_stops})
    GROUP BY race_id, driver_id, stint
)
