SELECT race_id, driver_id, lap, year, circuit_id, constructor_id, l.position, l.milliseconds,
       is_pit_lap, stint, laps_since_stop
FROM ${laps_with_stops} AS l
LEFT JOIN ${race_attributes} USING (race_id)
LEFT JOIN ${entries} USING (race_id, driver_id)
