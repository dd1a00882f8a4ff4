WITH laps AS ${laps_with_stops},
usual AS (
    SELECT race_id, driver_id, median(milliseconds) AS usual_ms
    FROM laps WHERE NOT is_pit_lap AND NOT is_out_lap GROUP BY ALL
)
SELECT race_id, driver_id, s.lap,
       min(milliseconds) FILTER (laps.lap = s.lap) AS in_lap_ms,
       min(milliseconds) FILTER (laps.lap = s.lap::BIGINT + 1) AS out_lap_ms,
       usual_ms, in_lap_ms::BIGINT + out_lap_ms - 2 * usual_ms AS lost_ms,
       min(position) FILTER (laps.lap = s.lap::BIGINT + 1)
           - min(position) FILTER (laps.lap = s.lap::BIGINT - 1) AS places_lost
FROM ${stops} AS s
LEFT JOIN usual USING (race_id, driver_id)
LEFT JOIN laps USING (race_id, driver_id)
GROUP BY race_id, driver_id, s.lap, usual_ms
