WITH texts AS (SELECT *, trim(time, ' ') AS text FROM lap_times)
SELECT race_id, driver_id, lap, time, milliseconds, parsed_ms,
       CASE WHEN coalesce(milliseconds, 0) <= 0 THEN 'bad_milliseconds'
            WHEN parsed_ms IS NULL THEN 'unreadable_text'
            WHEN parsed_ms <> milliseconds THEN 'mismatch' END AS issue,
       CASE WHEN milliseconds > 0 THEN milliseconds WHEN parsed_ms > 0 THEN parsed_ms END
           AS repaired_ms
FROM ${parsed_time_texts} WHERE issue IS NOT NULL
