-- Each JSON record's object, null if the record is broken, and its whole numbers by key.
WITH arrays AS (
    SELECT dataset, object_key, modified_at,
           if(try(json_type(text)) = 'ARRAY', try(json_extract(text, '$[*]')), [NULL]) AS elements
    FROM ${data_files}
    WHERE dataset IN ('pit_stops', 'qualifying') AND regexp_matches(text, '\S')
), records AS (
    SELECT dataset, object_key, modified_at, line_no AS record_no, try_cast(line AS JSON) AS value
    FROM ${file_lines}
    WHERE dataset IN ('constructors', 'drivers', 'results')
    UNION ALL
    SELECT dataset, object_key, modified_at, generate_subscripts(elements, 1), unnest(elements)
    FROM arrays
)
SELECT *, map_from_entries([(name, doc ->> name) FOR name IN list_distinct(json_keys(doc))
                            IF json_type(doc -> name) IN ('BIGINT', 'UBIGINT')]) AS whole
FROM (SELECT * EXCLUDE (value), if(json_type(value) = 'OBJECT', value, NULL) AS doc FROM records)
