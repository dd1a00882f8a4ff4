-- The lap files as a feed whose line numbers name a file and a place in it.
WITH lap_feed AS (
    SELECT {'file': object_key, 'place': line_no} AS line_no, line
    FROM ${file_lines} WHERE dataset = 'lap_times'
)
SELECT published.line_no.file AS source_key, published.line_no.place AS line_no, * EXCLUDE (line_no)
FROM ${stream_publish_laps} AS published
