-- The last record of each lap.
SELECT * FROM ${streamed_laps}
QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, lap ORDER BY delivery_id DESC, record_index DESC) = 1
