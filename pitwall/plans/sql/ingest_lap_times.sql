SELECT * EXCLUDE (source_key, record) FROM ${delivered_laps}
