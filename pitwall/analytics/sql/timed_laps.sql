SELECT race_id, driver_id, lap, min(milliseconds) AS milliseconds, min(position) AS position
FROM lap_times
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND milliseconds > 0
GROUP BY race_id, driver_id, lap
