WITH fact AS ${fact_races_results},
laps AS (SELECT lap_times.*, year, circuit_id FROM lap_times JOIN races USING (race_id)),
stops AS (SELECT pit_stops.*, year, circuit_id FROM pit_stops JOIN races USING (race_id))
SELECT 'fact_races_results' AS table_name, 14 AS column_count, count(*) AS row_count,
       count(DISTINCT fact) AS distinct_rows
FROM fact
UNION ALL SELECT 'race_laps', 8, count(*), count(DISTINCT laps) FROM laps
UNION ALL SELECT 'race_pit_stops', 9, count(*), count(DISTINCT stops) FROM stops
