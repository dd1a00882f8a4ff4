SELECT try_cast(whole['constructorId'] AS BIGINT) AS constructor_id,
       doc ->> 'constructorRef' AS constructor_ref, doc ->> 'name' AS name,
       doc ->> 'nationality' AS nationality, doc ->> 'url' AS url
FROM ${json_records} WHERE dataset = 'constructors'
