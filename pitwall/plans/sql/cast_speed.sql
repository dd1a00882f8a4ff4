SELECT result_id, fastest_lap_speed::DOUBLE AS fastest_lap_speed FROM ${replace_null_marker}
