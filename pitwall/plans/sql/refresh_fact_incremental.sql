-- The fact built anew, with each stored table shadowed by its updated form.
WITH new_results AS (SELECT DISTINCT * FROM ${ingest_results} WHERE result_id IS NOT NULL),
new_races AS (SELECT DISTINCT * FROM ${ingest_races} WHERE race_id IS NOT NULL),
new_drivers AS (SELECT DISTINCT * FROM ${ingest_drivers} WHERE driver_id IS NOT NULL),
new_teams AS (SELECT DISTINCT * FROM ${ingest_constructors} WHERE constructor_id IS NOT NULL),
new_circuits AS (SELECT DISTINCT * FROM ${ingest_circuits} WHERE circuit_id IS NOT NULL),
new_qualifying AS (SELECT DISTINCT * FROM ${ingest_qualifying} WHERE qualify_id IS NOT NULL),
results AS (FROM new_results UNION ALL FROM results ANTI JOIN new_results USING (result_id)),
races AS (FROM new_races UNION ALL FROM races ANTI JOIN new_races USING (race_id)),
drivers AS (FROM new_drivers UNION ALL FROM drivers ANTI JOIN new_drivers USING (driver_id)),
constructors AS (
    FROM new_teams UNION ALL FROM constructors ANTI JOIN new_teams USING (constructor_id)
),
circuits AS (FROM new_circuits UNION ALL FROM circuits ANTI JOIN new_circuits USING (circuit_id)),
qualifying AS (
    FROM new_qualifying UNION ALL FROM qualifying ANTI JOIN new_qualifying USING (qualify_id)
)
SELECT * FROM ${fact_races_results}
