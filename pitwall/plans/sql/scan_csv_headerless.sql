SELECT * FROM ${ingest_lap_times} AS source (raceId, driverId)
