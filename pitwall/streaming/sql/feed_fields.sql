-- The six text fields of each non-blank feed line.
SELECT line_no, cells[1] AS race_id, cells[2] AS driver_id, cells[3] AS lap, cells[4] AS position,
       cells[5] AS time, cells[6] AS milliseconds
FROM (
    SELECT line_no,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lap_feed WHERE trim(line) <> ''
)
