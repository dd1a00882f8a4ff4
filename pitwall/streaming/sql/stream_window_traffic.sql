SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, race_id, count(*) AS records,
       count(DISTINCT (driver_id, lap)) AS distinct_laps,
       count(*) FILTER (received_at > sent_at + INTERVAL 10 MINUTE) AS late_records,
       floor(max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM ${streamed_laps} GROUP BY ALL
