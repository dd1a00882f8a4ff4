-- The delivered results, each with the place it came from.
SELECT modified_at, object_key, record_no,
       try_cast(whole['resultId'] AS BIGINT) AS result_id,
       try_cast(whole['raceId'] AS BIGINT) AS race_id,
       try_cast(whole['driverId'] AS BIGINT) AS driver_id,
       try_cast(whole['constructorId'] AS BIGINT) AS constructor_id,
       try_cast(whole['number'] AS INT) AS number, try_cast(whole['grid'] AS INT) AS grid,
       try_cast(whole['position'] AS INT) AS position, doc ->> 'positionText' AS position_text,
       try_cast(whole['positionOrder'] AS INT) AS position_order,
       try_cast((doc -> 'points')::VARCHAR AS FLOAT) AS points,
       try_cast(whole['laps'] AS INT) AS laps, doc ->> 'time' AS time,
       try_cast(whole['milliseconds'] AS INT) AS milliseconds,
       coalesce(try_cast(whole['fastesLap'] AS INT), try_cast(whole['fastestLap'] AS INT))
           AS fastest_lap,
       try_cast(whole['rank'] AS INT) AS rank, doc ->> 'fastestLapTime' AS fastest_lap_time,
       doc ->> 'fastestLapSpeed' AS fastest_lap_speed,
       try_cast(whole['statusId'] AS BIGINT) AS status_id
FROM ${json_records} WHERE dataset = 'results'
