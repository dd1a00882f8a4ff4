WITH kept_circuits AS (SELECT circuit_id::VARCHAR FROM circuits WHERE circuit_id IS NOT NULL),
kept_drivers AS (SELECT driver_id::VARCHAR FROM drivers WHERE driver_id IS NOT NULL),
kept_constructors AS (
    SELECT constructor_id::VARCHAR FROM constructors WHERE constructor_id IS NOT NULL
), kept_races AS (
    SELECT race_id::VARCHAR FROM races
    WHERE race_id IS NOT NULL AND (circuit_id IS NULL OR circuit_id::VARCHAR IN (FROM kept_circuits))
), judged (table_name, cells, key, is_orphan) AS (
    SELECT 'circuits', [*COLUMNS(*)], [circuit_id],
            false
        FROM (SELECT COLUMNS(*)::VARCHAR FROM circuits)
    UNION ALL SELECT 'constructors', [*COLUMNS(*)], [constructor_id],
            false
        FROM (SELECT COLUMNS(*)::VARCHAR FROM constructors)
    UNION ALL SELECT 'drivers', [*COLUMNS(*)], [driver_id],
            false
        FROM (SELECT COLUMNS(*)::VARCHAR FROM drivers)
    UNION ALL SELECT 'races', [*COLUMNS(*)], [race_id],
            circuit_id IS NOT NULL AND circuit_id NOT IN (FROM kept_circuits)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM races)
    UNION ALL SELECT 'results', [*COLUMNS(*)], [race_id, driver_id],
            race_id IS NOT NULL AND race_id NOT IN (FROM kept_races)
            OR driver_id IS NOT NULL AND driver_id NOT IN (FROM kept_drivers)
            OR constructor_id IS NOT NULL AND constructor_id NOT IN (FROM kept_constructors)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM results)
    UNION ALL SELECT 'qualifying', [*COLUMNS(*)], [race_id, driver_id],
            race_id IS NOT NULL AND race_id NOT IN (FROM kept_races)
            OR driver_id IS NOT NULL AND driver_id NOT IN (FROM kept_drivers)
            OR constructor_id IS NOT NULL AND constructor_id NOT IN (FROM kept_constructors)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM qualifying)
    UNION ALL SELECT 'pit_stops', [*COLUMNS(*)], [race_id, driver_id, stop],
            race_id IS NOT NULL AND race_id NOT IN (FROM kept_races)
            OR driver_id IS NOT NULL AND driver_id NOT IN (FROM kept_drivers)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM pit_stops)
    UNION ALL SELECT 'lap_times', [*COLUMNS(*)], [race_id, driver_id, lap],
            race_id IS NOT NULL AND race_id NOT IN (FROM kept_races)
            OR driver_id IS NOT NULL AND driver_id NOT IN (FROM kept_drivers)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM lap_times)
), by_key AS (
    SELECT table_name, key, list_count(key) = len(key) AS has_key, is_orphan, count(*) AS n,
           count(DISTINCT cells) AS versions, min(len(cells) - list_count(cells)) AS fewest_nulls
    FROM judged GROUP BY table_name, key, is_orphan
), tables AS (
    SELECT unnest(['circuits', 'constructors', 'drivers', 'races', 'results', 'qualifying',
                   'pit_stops', 'lap_times']) AS table_name
), totals AS (
    SELECT table_name, sum(n) AS input_rows, sum(n) FILTER (NOT has_key) AS null_key_rows,
           sum(n) FILTER (has_key AND is_orphan) AS orphan_rows,
           sum(n - versions) FILTER (has_key AND NOT is_orphan) AS copy_rows,
           sum(versions - 1) FILTER (has_key AND NOT is_orphan) AS conflict_rows,
           count(*) FILTER (has_key AND NOT is_orphan) AS kept_rows,
           sum(fewest_nulls) FILTER (has_key AND NOT is_orphan) AS kept_null_cells
    FROM tables LEFT JOIN by_key USING (table_name) GROUP BY table_name
)
SELECT table_name, coalesce(COLUMNS('.*_(rows|cells)'), 0)::BIGINT AS '\0' FROM totals
