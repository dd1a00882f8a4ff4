-- One row per driver and race, each column taking its least value.
SELECT race_id, driver_id, min(COLUMNS(* EXCLUDE (race_id, driver_id)))
FROM results WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY race_id, driver_id
