SELECT race_id, abandon_rate, coalesce(stops, 0) / entrants AS stops_per_entrant, slow_lap_share
FROM (
    SELECT race_id, count(*) AS entrants, avg((position IS NULL)::INT) AS abandon_rate
    FROM ${entries} GROUP BY race_id
)
JOIN (
    SELECT race_id, avg((5 * milliseconds::BIGINT > 6 * race_median_ms)::INT) AS slow_lap_share
    FROM ${laps_with_medians} GROUP BY race_id
) USING (race_id)
LEFT JOIN (SELECT race_id, count(*) AS stops FROM ${stops} GROUP BY race_id) USING (race_id)
