SELECT result_id, replace(fastest_lap_speed, '\N', '0') AS fastest_lap_speed FROM results
