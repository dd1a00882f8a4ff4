SELECT object_key, 'raw/' || object_key AS raw_key FROM source_objects
