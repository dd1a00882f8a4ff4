WITH cleaned AS (
    SELECT 'circuits' AS dataset, [*COLUMNS(*)] AS nulls
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_circuits})
    UNION ALL SELECT 'races', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_races})
    UNION ALL SELECT 'constructors', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_constructors})
    UNION ALL SELECT 'drivers', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_drivers})
    UNION ALL SELECT 'results', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_results})
    UNION ALL SELECT 'pit_stops', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_pit_stops})
    UNION ALL SELECT 'lap_times', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_lap_times})
    UNION ALL SELECT 'qualifying', [*COLUMNS(*)]
        FROM (SELECT COLUMNS(*) IS NULL FROM ${ingest_qualifying})
), datasets AS (
    SELECT table_name, has_spec, sum(files)::BIGINT AS files FROM ${discover_datasets} GROUP BY ALL
)
SELECT table_name, if(has_spec, 'loaded', 'no_spec') AS status, files,
       if(has_spec, count(nulls), NULL) AS lake_rows,
       if(has_spec, count(nulls), NULL) AS database_rows,
       if(has_spec, coalesce(sum(list_sum(nulls::INT[])), 0), NULL)::BIGINT AS null_cells,
       if(has_spec, count(*) FILTER (list_bool_and(nulls)), NULL) AS blank_rows
FROM datasets LEFT JOIN cleaned ON dataset = table_name
GROUP BY table_name, has_spec, files
