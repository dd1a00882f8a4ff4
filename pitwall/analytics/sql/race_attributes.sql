SELECT race_id, min(year) AS year, min(round) AS round, min(circuit_id) AS circuit_id,
       min(race_date) AS race_date
FROM races GROUP BY race_id
