SELECT driver_id, results.* EXCLUDE (driver_id) FROM results JOIN drivers USING (driver_id)
