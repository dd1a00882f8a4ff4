WITH elapsed AS (
    SELECT race_id, driver_id, lap, (sum(milliseconds) OVER own)::BIGINT AS elapsed_ms
    FROM ${timed_laps} WHERE lap >= 1
    WINDOW own AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY row_number() OVER own = lap
)
SELECT *, (row_number() OVER field)::INT AS running_order,
       elapsed_ms - first(elapsed_ms) OVER field AS gap_to_leader_ms,
       lag(driver_id) OVER field AS driver_ahead,
       elapsed_ms - lag(elapsed_ms) OVER field AS gap_ahead_ms
FROM elapsed WINDOW field AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)
