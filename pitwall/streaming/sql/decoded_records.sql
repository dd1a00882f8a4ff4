WITH decoded AS (
    SELECT *, try(decode(from_base64(nullif(data, '')))) AS message,
           CASE WHEN coalesce(data, '') = '' THEN 'no_data'
                WHEN NOT regexp_full_match(
                    data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                    THEN 'bad_base64'
                WHEN message IS NULL THEN 'bad_utf8'
                WHEN try(json_type(message)) = 'OBJECT' THEN 'ok' ELSE 'bad_json' END AS status
    FROM ${delivered_records}
)
SELECT * EXCLUDE (doc), doc ->> 'race_id' AS race_id, doc ->> 'driver_id' AS driver_id,
       doc ->> 'lap' AS lap, doc ->> 'position' AS position, doc ->> 'time' AS time,
       doc ->> 'milliseconds' AS milliseconds
FROM (SELECT *, if(status = 'ok', message, NULL) AS doc FROM decoded)
