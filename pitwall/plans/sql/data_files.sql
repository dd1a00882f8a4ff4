-- The source objects that hold records, each with its dataset and its text.
SELECT object_key, modified_at, content, try(decode(content)) AS text,
       split_part(object_key, '/', 1) AS entry_name,
       split_part(split_part(object_key, '/', 1), '.', 1) AS dataset
FROM source_objects
WHERE NOT ends_with(object_key, '/') AND NOT regexp_matches(object_key, '(^|/)[._]')
