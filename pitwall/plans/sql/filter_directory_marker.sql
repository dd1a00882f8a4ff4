SELECT object_key, modified_at, octet_length(content) AS size_bytes
FROM source_objects WHERE object_key NOT LIKE '%/'
