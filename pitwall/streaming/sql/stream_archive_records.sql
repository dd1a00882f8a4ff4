SELECT delivery_id, record_index, received_at, status,
       race_id, driver_id, lap, position, time, milliseconds
FROM ${decoded_records}
