SELECT delivery_id, record_index, race_id, driver_id, lap, milliseconds,
       min(milliseconds) OVER own AS previous_best_ms,
       coalesce(milliseconds < min(milliseconds) OVER race, true) AS is_race_best
FROM ${streamed_laps} WHERE milliseconds > 0
WINDOW own AS (PARTITION BY race_id, driver_id ORDER BY delivery_id, record_index
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       race AS (PARTITION BY race_id ORDER BY delivery_id, record_index
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY previous_best_ms IS NULL OR milliseconds < previous_best_ms
