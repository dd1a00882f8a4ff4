SELECT race_id, driver_id, lap, l.position, l.milliseconds, year, circuit_id, surname,
       constructor_id
FROM ${standing_laps} AS l
LEFT JOIN ${race_attributes} USING (race_id)
LEFT JOIN (SELECT driver_id, min(surname) AS surname FROM drivers GROUP BY ALL) USING (driver_id)
LEFT JOIN ${entries} USING (race_id, driver_id)
