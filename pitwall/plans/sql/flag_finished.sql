SELECT result_id, position, (position IS NOT NULL)::INT AS has_finished FROM results
