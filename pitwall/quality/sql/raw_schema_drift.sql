WITH specs (dataset, names) AS (VALUES
    ('constructors', 'constructorId constructorRef name nationality url'),
    ('drivers', 'driverId driverRef number code forename surname dob nationality url'),
    ('results', 'resultId raceId driverId constructorId number grid position positionText'
        || ' positionOrder points laps time milliseconds fastesLap fastestLap rank'
        || ' fastestLapTime fastestLapSpeed statusId'),
    ('qualifying', 'qualifyId raceId driverId constructorId number position q1 q2 q3'),
    ('pit_stops', 'raceId driverId stop lap time duration milliseconds')
), objects AS (
    SELECT dataset, object_key, json_keys(doc) AS names FROM ${json_records} WHERE doc IS NOT NULL
), fields AS (
    SELECT dataset, field_name, bool_or(declared) AS declared
    FROM (SELECT dataset, unnest(split(names, ' ')) AS field_name, true AS declared FROM specs
          UNION SELECT dataset, unnest(names), false FROM objects)
    GROUP BY ALL
)
SELECT dataset AS table_name, field_name, declared,
       count(*) FILTER (list_contains(names, field_name)) AS objects_with,
       count(*) FILTER (NOT list_contains(names, field_name)) AS objects_without,
       count(DISTINCT object_key) FILTER (list_contains(names, field_name)) AS files_with
FROM fields LEFT JOIN objects USING (dataset) GROUP BY ALL
