SELECT *, median(milliseconds) OVER (PARTITION BY race_id, driver_id) AS median_ms,
       median(milliseconds) OVER (PARTITION BY race_id) AS race_median_ms
FROM ${timed_laps}
