SELECT * EXCLUDE (line_no) FROM ${feed_fields}
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY line_no DESC) = 1
