SELECT circuit_id, races.* EXCLUDE (circuit_id) FROM races JOIN circuits USING (circuit_id)
