WITH stored AS (
    SELECT * FROM ${decoded_records}
    QUALIFY bool_and(coalesce(race_id <> '' AND driver_id <> '', false))
            OVER (PARTITION BY delivery_id ORDER BY record_index)
)
SELECT race_id, driver_id, lap, position, time, milliseconds FROM stored
QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id ORDER BY delivery_id DESC, record_index DESC) = 1
