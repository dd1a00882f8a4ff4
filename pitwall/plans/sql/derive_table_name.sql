SELECT object_key, entry_name, dataset AS table_name FROM ${data_files}
