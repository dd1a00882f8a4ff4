SELECT result_id, position, if(position = 1, 1, 0) AS has_won FROM results
