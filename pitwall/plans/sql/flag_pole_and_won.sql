SELECT result_id, position, q_position,
       if(position = 1 AND q_position = 1, 1, 0) AS has_made_pole_and_won
FROM ${join_results_qualifying}
