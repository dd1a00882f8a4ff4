SELECT result_id, position, (position IS NULL)::INT AS has_abandoned FROM results
