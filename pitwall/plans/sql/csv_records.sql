-- Each CSV record's cells, and beside them those cells that are whole numbers.
SELECT dataset, object_key, line, cells,
       [if(regexp_full_match(cell, '[+-]?\d+'), cell, NULL) FOR cell IN cells] AS whole
FROM (
    SELECT dataset, object_key, line,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM ${file_lines}
    WHERE dataset = 'lap_times' OR (dataset IN ('circuits', 'races', 'weather') AND line_no > 1)
)
