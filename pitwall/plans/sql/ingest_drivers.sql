SELECT try_cast(whole['driverId'] AS BIGINT) AS driver_id, doc ->> 'driverRef' AS driver_ref,
       try_cast(whole['number'] AS INT) AS number, doc ->> 'code' AS code,
       doc ->> 'forename' AS forename, doc ->> 'surname' AS surname,
       try_strptime(doc ->> 'dob', '%Y-%m-%d')::DATE AS driver_birthdate,
       doc ->> 'nationality' AS nationality, doc ->> 'url' AS url
FROM ${json_records} WHERE dataset = 'drivers'
