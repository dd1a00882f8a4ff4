SELECT entry_name, dataset AS table_name, count(*) AS files,
       sum(octet_length(content))::BIGINT AS size_bytes, max(modified_at) AS last_modified,
       dataset IN ('circuits', 'races', 'constructors', 'drivers', 'results', 'pit_stops',
                   'lap_times', 'qualifying') AS has_spec
FROM ${data_files}
GROUP BY entry_name, dataset
