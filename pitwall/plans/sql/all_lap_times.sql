SELECT * FROM lap_times
