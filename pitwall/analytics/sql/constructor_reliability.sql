SELECT *, rank() OVER (PARTITION BY year ORDER BY abandon_rate, starts DESC)::INT
              AS reliability_rank
FROM (
    SELECT year, constructor_name, count(DISTINCT (race_id, driver_id)) AS starts,
           count(DISTINCT (race_id, driver_id)) FILTER (position IS NULL) AS abandonments,
           abandonments / starts AS abandon_rate
    FROM ${matched_results} WHERE year IS NOT NULL AND constructor_name IS NOT NULL
    GROUP BY year, constructor_name
)
