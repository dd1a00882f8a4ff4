WITH starts AS (
    SELECT * FROM ${entries} JOIN ${race_attributes} USING (race_id)
    WHERE laps >= 0 AND circuit_id IS NOT NULL
), steps AS (
    SELECT circuit_id, laps,
           (SELECT count(*) FROM starts AS other
            WHERE other.circuit_id = starts.circuit_id AND other.laps >= starts.laps) AS at_risk,
           count(*) AS abandonments
    FROM starts WHERE position IS NULL GROUP BY circuit_id, laps
)
SELECT *, product(1 - abandonments / at_risk) OVER (PARTITION BY circuit_id ORDER BY laps)
              AS survival
FROM steps
