SELECT race_id, driver_id, e.laps AS official_laps, count(l.lap) AS timed_laps,
       e.milliseconds AS official_ms, sum(l.milliseconds)::BIGINT AS timed_ms,
       CASE WHEN count(e.race_id) = 0 THEN 'no_result'
            WHEN official_laps IS NULL THEN 'laps_unknown'
            WHEN official_laps <> timed_laps THEN 'laps_differ'
            WHEN official_ms <> timed_ms THEN 'time_differs' ELSE 'ok' END AS status
FROM ${entries} AS e FULL JOIN ${timed_laps} AS l USING (race_id, driver_id)
GROUP BY race_id, driver_id, official_laps, official_ms
