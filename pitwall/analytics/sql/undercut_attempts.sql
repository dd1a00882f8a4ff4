WITH gaps AS ${race_gaps_by_lap},
stops AS ${stops},
attempts AS (
    SELECT s.race_id, s.driver_id, s.lap, driver_ahead AS rival_id, gap_ahead_ms AS gap_before_ms,
           (SELECT min(lap) FROM stops AS r
            WHERE r.race_id = s.race_id AND r.driver_id = driver_ahead AND r.lap >= s.lap)
               AS rival_stop_lap
    FROM stops AS s
    JOIN gaps ON (gaps.race_id, gaps.driver_id, gaps.lap + 1) = (s.race_id, s.driver_id, s.lap)
)
SELECT a.race_id, a.driver_id, a.lap, rival_id, rival_stop_lap, gap_before_ms,
       own.elapsed_ms - rival.elapsed_ms AS gap_after_ms, gap_after_ms < 0 AS succeeded
FROM attempts AS a
LEFT JOIN gaps AS own
    ON (own.race_id, own.driver_id, own.lap - 1) = (a.race_id, a.driver_id, rival_stop_lap)
LEFT JOIN gaps AS rival
    ON (rival.race_id, rival.driver_id, rival.lap - 1) = (a.race_id, rival_id, rival_stop_lap)
WHERE rival_stop_lap - a.lap BETWEEN 1 AND 5
