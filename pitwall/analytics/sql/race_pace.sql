SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms, median_ms,
       count(*) FILTER (is_clean) AS clean_laps,
       stddev_samp(milliseconds) FILTER (is_clean) AS clean_stddev_ms,
       median_ms / race_median_ms AS pace_ratio
FROM (SELECT *, 100 * milliseconds::BIGINT <= 107 * median_ms AS is_clean FROM ${laps_with_medians})
GROUP BY race_id, driver_id, median_ms, race_median_ms
