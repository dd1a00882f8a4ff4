WITH keyed (table_name, key_columns, parts, version) AS (
    SELECT 'circuits', 'circuit_id', [circuit_id], to_json(t) FROM circuits AS t
    UNION ALL SELECT 'races', 'race_id', [race_id], to_json(t) FROM races AS t
    UNION ALL SELECT 'constructors', 'constructor_id', [constructor_id], to_json(t)
        FROM constructors AS t
    UNION ALL SELECT 'drivers', 'driver_id', [driver_id], to_json(t) FROM drivers AS t
    UNION ALL SELECT 'results', 'result_id', [result_id], to_json(t) FROM results AS t
    UNION ALL SELECT 'results', 'race_id,driver_id', [race_id, driver_id], to_json(t)
        FROM results AS t
    UNION ALL SELECT 'qualifying', 'qualify_id', [qualify_id], to_json(t) FROM qualifying AS t
    UNION ALL SELECT 'qualifying', 'race_id,driver_id', [race_id, driver_id], to_json(t)
        FROM qualifying AS t
    UNION ALL SELECT 'pit_stops', 'race_id,driver_id,stop', [race_id, driver_id, stop], to_json(t)
        FROM pit_stops AS t
    UNION ALL SELECT 'lap_times', 'race_id,driver_id,lap', [race_id, driver_id, lap], to_json(t)
        FROM lap_times AS t
)
SELECT table_name, key_columns, array_to_string(parts, ',') AS key_value, count(*) AS row_count,
       count(DISTINCT version) AS versions
FROM keyed WHERE list_count(parts) = len(parts)
GROUP BY table_name, key_columns, parts HAVING count(*) > 1
