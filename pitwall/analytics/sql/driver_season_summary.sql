SELECT year, driver_id, count(DISTINCT race_id) AS starts,
       count(DISTINCT race_id) FILTER (position = 1) AS wins,
       count(DISTINCT race_id) FILTER (q_position = 1) AS poles,
       count(DISTINCT race_id) FILTER (position = 1 AND q_position = 1) AS pole_wins,
       count(DISTINCT race_id) FILTER (position BETWEEN 1 AND 3) AS podiums,
       count(DISTINCT race_id) FILTER (position IS NULL) AS abandonments,
       min(position) AS best_position, wins / starts AS win_rate
FROM ${matched_results} WHERE year IS NOT NULL
GROUP BY year, driver_id
