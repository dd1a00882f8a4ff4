SELECT line_no, concat(race_id, '/', driver_id) AS partition_key,
       to_json(struct_pack(race_id, driver_id, lap, position, time, milliseconds))::VARCHAR
           AS message,
       * EXCLUDE (line_no)
FROM ${feed_fields}
