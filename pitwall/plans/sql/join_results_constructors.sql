SELECT constructor_id, results.* EXCLUDE (constructor_id), name AS constructor_name
FROM results JOIN constructors USING (constructor_id)
