SELECT * FROM ${stream_ingest_new_files} AS source (source_key, raceId, driverId)
