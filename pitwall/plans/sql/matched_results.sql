-- One row per match of a result to its race, circuit, driver, team and qualifying row.
SELECT results.*, races.year, races.circuit_id, constructors.name AS constructor_name,
       qualifying.position AS q_position
FROM results
JOIN races USING (race_id)
JOIN circuits USING (circuit_id)
JOIN drivers USING (driver_id)
JOIN constructors USING (constructor_id)
JOIN qualifying USING (race_id, driver_id)
