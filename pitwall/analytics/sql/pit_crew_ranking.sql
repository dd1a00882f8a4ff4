WITH rated AS (
    SELECT *, stop_ms - median(stop_ms) OVER (PARTITION BY race_id) AS excess_ms
    FROM ${stops} WHERE stop_ms < 120000
)
SELECT year, constructor_id, count(*) AS stops, min(stop_ms) AS best_ms,
       median(stop_ms) AS median_ms, median(excess_ms) AS median_excess_ms,
       rank() OVER (PARTITION BY year ORDER BY median(excess_ms))::INT AS crew_rank
FROM rated JOIN ${entries} USING (race_id, driver_id) JOIN ${race_attributes} USING (race_id)
WHERE year IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY year, constructor_id
