WITH marked AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER w + INTERVAL 5 MINUTE, true) AS opens
    FROM ${streamed_laps} WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY sent_at)
)
SELECT race_id, driver_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS records, min(lap) AS first_lap, max(lap) AS last_lap
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY race_id, driver_id ORDER BY sent_at) AS session
    FROM marked
)
GROUP BY race_id, driver_id, session
