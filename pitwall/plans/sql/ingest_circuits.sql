SELECT try_cast(whole[1] AS BIGINT) AS circuit_id, cells[2] AS circuit_ref,
       cells[3] AS circuit_name, cells[4] AS location, cells[5] AS country,
       try_cast(cells[6] AS FLOAT) AS latitud, try_cast(cells[7] AS FLOAT) AS longitud,
       try_cast(whole[8] AS INT) AS altitud, cells[9] AS url
FROM ${csv_records} WHERE dataset = 'circuits'
