SELECT * FROM ${ingest_races} AS source (raceId, year, round, circuitId, name, date, time, url)
