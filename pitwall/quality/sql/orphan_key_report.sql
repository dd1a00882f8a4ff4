WITH links (table_name, column_name, parent_table, ids) AS (
    SELECT 'races', 'circuit_id', 'circuits', list(circuit_id) FROM races
    UNION ALL SELECT 'results', 'race_id', 'races', list(race_id) FROM results
    UNION ALL SELECT 'results', 'driver_id', 'drivers', list(driver_id) FROM results
    UNION ALL SELECT 'results', 'constructor_id', 'constructors', list(constructor_id) FROM results
    UNION ALL SELECT 'qualifying', 'race_id', 'races', list(race_id) FROM qualifying
    UNION ALL SELECT 'qualifying', 'driver_id', 'drivers', list(driver_id) FROM qualifying
    UNION ALL SELECT 'qualifying', 'constructor_id', 'constructors', list(constructor_id)
        FROM qualifying
    UNION ALL SELECT 'pit_stops', 'race_id', 'races', list(race_id) FROM pit_stops
    UNION ALL SELECT 'pit_stops', 'driver_id', 'drivers', list(driver_id) FROM pit_stops
    UNION ALL SELECT 'lap_times', 'race_id', 'races', list(race_id) FROM lap_times
    UNION ALL SELECT 'lap_times', 'driver_id', 'drivers', list(driver_id) FROM lap_times
), parents (parent_table, id, is_known) AS (
    SELECT 'circuits', circuit_id, true FROM circuits
    UNION SELECT 'races', race_id, true FROM races
    UNION SELECT 'drivers', driver_id, true FROM drivers
    UNION SELECT 'constructors', constructor_id, true FROM constructors
), used AS (
    SELECT table_name, column_name, true AS is_row, unnest(ids) AS id FROM links
)
SELECT table_name, column_name, parent_table, count(is_row) AS row_count,
       count(is_row) - count(id) AS null_rows,
       count(id) FILTER (is_known IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (is_known IS NULL) AS orphan_keys
FROM (SELECT * EXCLUDE (ids) FROM links)
LEFT JOIN used USING (table_name, column_name)
LEFT JOIN parents USING (parent_table, id)
GROUP BY table_name, column_name, parent_table
