SELECT result_id, circuit_id, race_id, year, driver_id, constructor_name, position, q_position, laps
FROM ${matched_results}
