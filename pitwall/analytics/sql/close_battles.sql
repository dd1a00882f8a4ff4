SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap, driver_ahead,
       count(*)::INT AS laps, min(gap_ahead_ms) AS closest_gap_ms
FROM (
    SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_id, driver_ahead ORDER BY lap)
                  AS battle
    FROM ${race_gaps_by_lap} WHERE gap_ahead_ms <= 1000
)
GROUP BY race_id, driver_id, driver_ahead, battle HAVING count(*) >= 3
