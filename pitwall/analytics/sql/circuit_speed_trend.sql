WITH speeds AS (
    SELECT circuit_id, year, max(try_cast(fastest_lap_speed AS DOUBLE)) AS speed
    FROM ${matched_results}
    WHERE year IS NOT NULL AND regexp_full_match(fastest_lap_speed, ' *\+?[0-9.]+ *')
    GROUP BY circuit_id, year, race_id, driver_id
), seasons AS (
    SELECT circuit_id, year, count(*) AS timed_entries, avg(speed) AS mean_speed,
           max(speed) AS top_speed
    FROM speeds WHERE speed > 0 GROUP BY circuit_id, year
)
SELECT *, lag(year) OVER w AS previous_year, mean_speed / lag(mean_speed) OVER w AS speed_ratio
FROM seasons WINDOW w AS (PARTITION BY circuit_id ORDER BY year)
