WITH counted AS (
    SELECT result_id, race_id, driver_id, constructor_id,
           count(*) FILTER (NOT in_fact) AS result_rows, count(*) FILTER (in_fact) AS fact_rows
    FROM (SELECT *, false AS in_fact FROM results
          UNION ALL BY NAME SELECT *, true AS in_fact FROM ${matched_results})
    GROUP BY ALL
)
SELECT *, CASE
    WHEN NOT EXISTS (FROM races WHERE race_id = c.race_id) THEN 'no_race'
    WHEN NOT EXISTS (FROM drivers WHERE driver_id = c.driver_id) THEN 'no_driver'
    WHEN NOT EXISTS (FROM constructors WHERE constructor_id = c.constructor_id)
        THEN 'no_constructor'
    WHEN NOT EXISTS (FROM races JOIN circuits USING (circuit_id) WHERE race_id = c.race_id)
        THEN 'no_circuit'
    WHEN NOT EXISTS (FROM qualifying WHERE race_id = c.race_id AND driver_id = c.driver_id)
        THEN 'no_qualifying'
    WHEN fact_rows > result_rows THEN 'multiplied' ELSE 'ok' END AS verdict
FROM counted AS c
