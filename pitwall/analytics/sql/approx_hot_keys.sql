SELECT key_column, key_value, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS total_rows
FROM (UNPIVOT lap_times ON race_id, driver_id INTO NAME key_column VALUE key_value)
GROUP BY key_column, key_value
QUALIFY 200 * approx_rows >= total_rows
