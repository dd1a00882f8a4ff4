SELECT * EXCLUDE (modified_at, object_key, record_no) FROM ${delivered_results}
