SELECT * FROM ${ingest_pit_stops} AS source (raceId, driverId)
