WITH scored AS (
    SELECT * FROM ${scored_entries} JOIN ${race_attributes} USING (race_id)
), totals AS (
    SELECT calendar.year, calendar.round, driver_id, sum(points) AS total_points,
           count(*) FILTER (position = 1) AS wins
    FROM (SELECT DISTINCT year, round FROM scored) AS calendar
    JOIN scored ON scored.year = calendar.year AND scored.round <= calendar.round
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year, round ORDER BY total_points DESC, wins DESC)::INT
              AS standing
FROM totals
