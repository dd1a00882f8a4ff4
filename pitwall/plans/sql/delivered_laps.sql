-- The delivered laps, each with its file and the text of its line.
SELECT object_key AS source_key, line AS record,
       try_cast(whole[1] AS BIGINT) AS race_id, try_cast(whole[2] AS BIGINT) AS driver_id,
       try_cast(whole[3] AS INT) AS lap, try_cast(whole[4] AS INT) AS position,
       cells[5] AS time, try_cast(whole[6] AS INT) AS milliseconds
FROM ${csv_records} WHERE dataset = 'lap_times'
