SELECT delivery_id, min(record_index) FILTER (is_bad) AS failed_at,
       arg_min(if(status = 'ok', 'missing_key', status), record_index) FILTER (is_bad) AS reason,
       count(*) - failed_at AS unstored_records
FROM (
    SELECT *, (race_id <> '' AND driver_id <> '' AND lap <> '') IS NOT TRUE AS is_bad
    FROM ${decoded_records}
)
GROUP BY delivery_id HAVING failed_at IS NOT NULL
