WITH slow AS (
    SELECT race_id, lap, median(milliseconds) / race_median_ms AS ratio
    FROM ${laps_with_medians} GROUP BY race_id, lap, race_median_ms
    HAVING 5 * median(milliseconds) > 6 * race_median_ms
)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*)::INT AS laps,
       max(ratio) AS peak_ratio
FROM (SELECT *, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS period FROM slow)
GROUP BY race_id, period
