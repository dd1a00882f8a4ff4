SELECT * FROM races
