WITH records AS (
    SELECT topic, msg_partition, timezone('UTC', msg_timestamp)::DATE AS day,
           coalesce(octet_length(msg_value), 0) AS size,
           count(*) OVER (PARTITION BY topic, msg_partition,
                          date_trunc('minute', timezone('UTC', msg_timestamp))) AS in_minute
    FROM topic_records
)
SELECT topic, msg_partition, day, count(*) AS records, sum(size)::BIGINT AS payload_bytes,
       max(size)::INTEGER AS largest_payload, max(in_minute) AS peak_minute_records,
       count(*) / avg(count(*)) OVER (PARTITION BY topic, day) AS load_ratio
FROM records
GROUP BY topic, msg_partition, day
