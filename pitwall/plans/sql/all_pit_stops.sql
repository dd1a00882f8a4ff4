SELECT * FROM pit_stops
