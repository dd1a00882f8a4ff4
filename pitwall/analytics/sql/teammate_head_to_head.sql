WITH members AS (
    SELECT * FROM ${entries}
    LEFT JOIN (SELECT race_id, driver_id, min(position) AS qualified FROM qualifying GROUP BY ALL)
        USING (race_id, driver_id)
)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (a.position_order < b.position_order) AS a_finished_ahead,
       count(*) FILTER (a.position_order > b.position_order) AS b_finished_ahead,
       count(*) FILTER (a.qualified < b.qualified) AS a_qualified_ahead,
       count(*) FILTER (a.qualified > b.qualified) AS b_qualified_ahead
FROM members AS a JOIN members AS b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id GROUP BY ALL
