SELECT race_id, results.* EXCLUDE (race_id), year, circuit_id
FROM results JOIN races USING (race_id)
