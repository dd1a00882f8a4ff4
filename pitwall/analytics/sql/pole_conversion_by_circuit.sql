SELECT circuit_id, count(DISTINCT race_id) AS races,
       count(DISTINCT (race_id, driver_id)) FILTER (q_position = 1) AS poles,
       count(DISTINCT (race_id, driver_id)) FILTER (position = 1) AS wins,
       count(DISTINCT (race_id, driver_id)) FILTER (position = 1 AND q_position = 1) AS pole_wins,
       pole_wins / nullif(poles, 0) AS conversion_rate,
       pole_wins / nullif(wins, 0) AS wins_from_pole_share
FROM ${matched_results} GROUP BY circuit_id
