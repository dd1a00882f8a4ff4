SELECT delivery_id, sent_at, received_at,
       (generate_subscripts(records, 1) - 1)::INT AS record_index,
       unnest(records).kinesis.data AS data
FROM lap_deliveries
