SELECT race_id, driver_id, previous + 1 AS first_missing, lap - 1 AS last_missing,
       lap - previous - 1 AS missing_laps
FROM (
    SELECT *, lag(lap, 1, 0) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS previous
    FROM ${streamed_laps}
)
WHERE lap - previous > 1
