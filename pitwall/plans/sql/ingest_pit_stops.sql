SELECT try_cast(whole['raceId'] AS BIGINT) AS race_id,
       try_cast(whole['driverId'] AS BIGINT) AS driver_id,
       try_cast(whole['stop'] AS INT) AS stop, try_cast(whole['lap'] AS INT) AS lap,
       doc ->> 'time' AS time, doc ->> 'duration' AS duration,
       try_cast(whole['milliseconds'] AS INT) AS milliseconds
FROM ${json_records} WHERE dataset = 'pit_stops'
