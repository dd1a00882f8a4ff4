-- The non-blank lines of all data files, numbered from 1 within each file.
SELECT * FROM (
    SELECT dataset, object_key, modified_at,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(text, '\r?\n') AS lines FROM ${data_files})
)
WHERE trim(line) <> ''
