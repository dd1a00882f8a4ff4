WITH starts AS (
    SELECT driver_id, race_id, race_date, if(position IS NULL, 'abandoned', 'finished') AS outcome
    FROM ${entries} JOIN ${race_attributes} USING (race_id) WHERE race_date IS NOT NULL
), marked AS (
    SELECT *, outcome IS DISTINCT FROM
              lag(outcome) OVER (PARTITION BY driver_id ORDER BY race_date, race_id) AS is_first
    FROM starts
), numbered AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY driver_id ORDER BY race_date, race_id)::INT
                  AS streak_no
    FROM marked
)
SELECT driver_id, streak_no, outcome, count(*) AS races,
       first(race_id ORDER BY race_date, race_id) AS first_race_id,
       last(race_id ORDER BY race_date, race_id) AS last_race_id,
       min(race_date) AS first_date, max(race_date) AS last_date
FROM numbered GROUP BY driver_id, streak_no, outcome
