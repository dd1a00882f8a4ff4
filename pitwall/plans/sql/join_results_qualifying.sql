SELECT race_id, driver_id, results.* EXCLUDE (race_id, driver_id),
       qualifying.position AS q_position
FROM results JOIN qualifying USING (race_id, driver_id)
