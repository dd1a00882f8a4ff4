WITH placed AS (
    SELECT race_id, driver_id, lap::BIGINT AS lap, min(position) AS position FROM lap_times
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
      AND position IS NOT NULL
    GROUP BY ALL
)
SELECT race_id, driver_id, count(*) AS laps, count(*) FILTER (position = 1) AS laps_led,
       min(position) AS best_position, max(position) AS worst_position,
       coalesce(sum(was - position) FILTER (was > position), 0)::BIGINT AS places_gained,
       coalesce(sum(position - was) FILTER (was < position), 0)::BIGINT AS places_lost
FROM placed
LEFT JOIN (SELECT race_id, driver_id, lap + 1 AS lap, position::BIGINT AS was FROM placed)
    USING (race_id, driver_id, lap)
GROUP BY race_id, driver_id
