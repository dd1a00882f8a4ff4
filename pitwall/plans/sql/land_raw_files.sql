SELECT object_key AS source_key, 'raw/' || object_key AS target_key,
       if(ends_with(object_key, '/'), 0, octet_length(content)) AS size_bytes,
       if(ends_with(object_key, '/'), NULL, sha256(content)) AS sha256
FROM source_objects
