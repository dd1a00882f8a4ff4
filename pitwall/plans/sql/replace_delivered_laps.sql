WITH delivered AS (SELECT DISTINCT * FROM ${ingest_lap_times} WHERE race_id IS NOT NULL)
SELECT * FROM delivered
UNION ALL
SELECT * FROM lap_times ANTI JOIN delivered USING (race_id)
