WITH texts AS (
    SELECT race_id, driver_id, unnest([1, 2, 3]) AS stage,
           trim(unnest([q1_lap_time, q2_lap_time, q3_lap_time]), ' ') AS text
    FROM qualifying WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
), bests AS (
    SELECT race_id, driver_id, coalesce(max(stage) FILTER (parsed_ms > 0), 0) AS last_stage,
           min(parsed_ms) FILTER (parsed_ms > 0) AS best_ms
    FROM ${parsed_time_texts} GROUP BY race_id, driver_id
)
SELECT *, best_ms - min(best_ms) OVER race AS gap_ms,
       best_ms / min(best_ms) OVER race AS time_ratio,
       if(best_ms IS NULL, NULL, rank() OVER (race ORDER BY best_ms NULLS LAST))::INT AS time_rank
FROM bests WINDOW race AS (PARTITION BY race_id)
