SELECT grid, coalesce(position::VARCHAR, 'abandoned') AS outcome, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY grid) AS share
FROM ${entries} WHERE grid IS NOT NULL GROUP BY grid, outcome
