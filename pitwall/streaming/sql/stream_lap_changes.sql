WITH changes AS (
    SELECT * FROM ${streamed_laps}
    WINDOW w AS (PARTITION BY race_id, driver_id, lap ORDER BY delivery_id, record_index)
    QUALIFY row_number() OVER w = 1 OR position IS DISTINCT FROM lag(position) OVER w
         OR time IS DISTINCT FROM lag(time) OVER w
         OR milliseconds IS DISTINCT FROM lag(milliseconds) OVER w
)
SELECT race_id, driver_id, lap, (row_number() OVER w)::INT AS version, delivery_id, position, time,
       milliseconds, lag(milliseconds) OVER w AS previous_ms
FROM changes WINDOW w AS (PARTITION BY race_id, driver_id, lap ORDER BY delivery_id, record_index)
