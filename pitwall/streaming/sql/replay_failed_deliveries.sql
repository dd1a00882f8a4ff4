WITH judged AS (
    SELECT *, coalesce(race_id <> '' AND driver_id <> '' AND lap <> '', false) AS is_good,
           bool_and(is_good) OVER (PARTITION BY delivery_id ORDER BY record_index) AS was_stored
    FROM ${decoded_records}
)
SELECT race_id, driver_id, lap, position, time, milliseconds, delivery_id, record_index,
       CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY race_id, driver_id, lap) THEN 'replaced'
            ELSE 'added' END AS outcome
FROM judged WHERE is_good
QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, lap ORDER BY delivery_id DESC, record_index DESC) = 1
