SELECT race_id, driver_id,
       row_number() OVER (
           PARTITION BY race_id ORDER BY last_lap DESC, position NULLS LAST, driver_id
       )::INT AS board_place,
       * EXCLUDE (race_id, driver_id)
FROM (
    SELECT race_id, driver_id, max(lap) AS last_lap, last(position ORDER BY lap) AS position,
           count(*) AS laps_seen, min(milliseconds) FILTER (milliseconds > 0) AS best_ms,
           (sum(milliseconds) FILTER (milliseconds > 0))::BIGINT AS total_ms
    FROM ${standing_laps} GROUP BY race_id, driver_id
)
