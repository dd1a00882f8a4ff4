SELECT race_id, driver_id, lap, min(milliseconds) FILTER (milliseconds > 0) AS stop_ms
FROM pit_stops WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
GROUP BY race_id, driver_id, lap
