-- Each timed lap set against all stops of its entry.
SELECT l.*, count(*) FILTER (s.lap = l.lap) > 0 AS is_pit_lap,
       count(*) FILTER (s.lap::BIGINT + 1 = l.lap) > 0 AS is_out_lap,
       (1 + count(*) FILTER (s.lap < l.lap))::INT AS stint,
       try_cast(l.lap::BIGINT - coalesce(max(s.lap) FILTER (s.lap < l.lap), 0) AS INT)
           AS laps_since_stop
FROM ${timed_laps} AS l LEFT JOIN ${stops} AS s USING (race_id, driver_id)
GROUP BY l.race_id, l.driver_id, l.lap, l.milliseconds, l.position
