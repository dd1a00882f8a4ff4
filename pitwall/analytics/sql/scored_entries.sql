SELECT race_id, driver_id, coalesce(max(points) FILTER (isfinite(points)), 0)::DOUBLE AS points,
       min(position) AS position, min(constructor_id) AS constructor_id
FROM results WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY race_id, driver_id
