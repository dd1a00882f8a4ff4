WITH streamed AS ${standing_laps},
laps AS (
    SELECT race_id, driver_id, lap, count(s.lap) > 0 AS in_stream, count(b.lap) > 0 AS in_batch,
           bool_or(s.position IS NOT DISTINCT FROM b.position
                   AND s.milliseconds IS NOT DISTINCT FROM b.milliseconds) AS is_same
    FROM streamed AS s FULL JOIN lap_times AS b USING (race_id, driver_id, lap)
    WHERE lap IS NOT NULL GROUP BY race_id, driver_id, lap
)
SELECT race_id, driver_id,
       count(*) FILTER (in_stream AND in_batch AND is_same) AS matching_laps,
       count(*) FILTER (in_stream AND in_batch AND NOT is_same) AS differing_laps,
       count(*) FILTER (NOT in_batch) AS stream_only_laps,
       count(*) FILTER (NOT in_stream) AS batch_only_laps
FROM laps GROUP BY race_id, driver_id HAVING bool_or(in_stream)
