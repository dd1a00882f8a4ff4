SELECT try_cast(whole[1] AS BIGINT) AS race_id, try_cast(whole[2] AS INT) AS year,
       try_cast(whole[3] AS INT) AS round, try_cast(whole[4] AS BIGINT) AS circuit_id,
       cells[5] AS race_name, try_strptime(cells[6], '%Y-%m-%d')::DATE AS race_date,
       cells[7] AS race_time, cells[8] AS url
FROM ${csv_records} WHERE dataset = 'races'
