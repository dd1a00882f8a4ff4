SELECT * EXCLUDE (source_key) FROM ${delivered_laps}
