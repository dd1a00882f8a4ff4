SELECT grouping(year, circuit_id, constructor_name)::INT AS rollup_level,
       year, circuit_id, constructor_name, count(*) AS fact_rows,
       count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position = 1 AND q_position = 1) AS pole_wins,
       count(*) FILTER (position IS NULL) AS abandonments, count(position) AS finishes,
       count(DISTINCT driver_id) AS distinct_drivers
FROM ${matched_results}
GROUP BY CUBE (year, circuit_id, constructor_name) HAVING count(*) > 0
