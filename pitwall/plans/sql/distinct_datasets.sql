SELECT DISTINCT dataset AS table_name FROM ${data_files}
