SELECT try_cast(whole['qualifyId'] AS BIGINT) AS qualify_id,
       try_cast(whole['raceId'] AS BIGINT) AS race_id,
       try_cast(whole['driverId'] AS BIGINT) AS driver_id,
       try_cast(whole['constructorId'] AS BIGINT) AS constructor_id,
       try_cast(whole['number'] AS INT) AS number, try_cast(whole['position'] AS INT) AS position,
       doc ->> 'q1' AS q1_lap_time, doc ->> 'q2' AS q2_lap_time, doc ->> 'q3' AS q3_lap_time
FROM ${json_records} WHERE dataset = 'qualifying'
