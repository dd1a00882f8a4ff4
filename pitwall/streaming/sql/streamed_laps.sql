-- The records with a numeric race, driver and lap.
SELECT * FROM (
    SELECT delivery_id, record_index, sent_at, received_at, time,
           try_cast(regexp_extract(COLUMNS(['race_id', 'driver_id']), '^\d+$') AS BIGINT),
           try_cast(regexp_extract(COLUMNS(['lap', 'position', 'milliseconds']), '^\d+$') AS INT)
    FROM ${decoded_records}
)
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
