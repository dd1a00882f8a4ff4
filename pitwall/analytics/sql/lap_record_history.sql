WITH daily AS (
    SELECT circuit_id, race_date, race_id, driver_id, lap, milliseconds
    FROM ${timed_laps} JOIN ${race_attributes} USING (race_id)
    WHERE circuit_id IS NOT NULL AND race_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id, race_date ORDER BY milliseconds, race_id, lap, driver_id) = 1
)
SELECT *, lag(milliseconds) OVER w - milliseconds AS improvement_ms,
       (lead(race_date) OVER w - race_date)::INT AS days_stood
FROM daily
WHERE NOT EXISTS (
    FROM daily AS earlier
    WHERE earlier.circuit_id = daily.circuit_id AND earlier.race_date < daily.race_date
      AND earlier.milliseconds <= daily.milliseconds
)
WINDOW w AS (PARTITION BY circuit_id ORDER BY race_date)
