SELECT *, rank() OVER (PARTITION BY year ORDER BY total_points DESC, wins DESC)::INT AS standing
FROM (
    SELECT year, constructor_id,
           (SELECT min(name) FROM constructors AS c WHERE c.constructor_id = e.constructor_id)
               AS constructor_name,
           sum(points) AS total_points, count(*) FILTER (position = 1) AS wins,
           count(*) FILTER (position BETWEEN 1 AND 3) AS podiums,
           count(DISTINCT driver_id) AS drivers_used
    FROM ${scored_entries} AS e JOIN ${race_attributes} USING (race_id)
    WHERE year IS NOT NULL AND constructor_id IS NOT NULL
    GROUP BY year, constructor_id
)
