SELECT try_cast(whole[1] AS BIGINT) AS race_id, cells[2] AS reading_time,
       try_cast(cells[3] AS FLOAT) AS temp, try_cast(cells[4] AS FLOAT) AS track_temp,
       cells[5] AS rain
FROM ${csv_records} WHERE dataset = 'weather'
