SELECT driver_id, count(race_id) AS starts, count(*) FILTER (position = 1) AS wins,
       count(DISTINCT constructor_id) AS teams, coalesce(sum(laps), 0)::BIGINT AS total_laps,
       min(race_date) AS first_race_date, max(race_date) AS last_race_date,
       (min(race_date) FILTER (position = 1) - born)::INT AS age_days_at_first_win
FROM (SELECT driver_id, min(driver_birthdate) AS born FROM drivers GROUP BY driver_id)
LEFT JOIN ${entries} USING (driver_id)
LEFT JOIN ${race_attributes} USING (race_id)
WHERE driver_id IS NOT NULL
GROUP BY driver_id, born
