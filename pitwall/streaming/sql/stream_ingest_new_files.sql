SELECT * EXCLUDE (record) FROM ${delivered_laps}
