WITH bests AS (
    SELECT * FROM ${timed_laps} JOIN ${race_attributes} USING (race_id)
    WHERE circuit_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id, driver_id ORDER BY milliseconds, race_id, lap) = 1
)
SELECT circuit_id, (row_number() OVER w)::INT AS place, driver_id, race_id, lap, milliseconds,
       milliseconds - first(milliseconds) OVER w AS gap_ms
FROM bests WINDOW w AS (PARTITION BY circuit_id ORDER BY milliseconds, race_id, lap, driver_id)
QUALIFY place <= 10
