WITH delays AS (
    SELECT topic,
           epoch_us(max(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
               - epoch_us(msg_timestamp) AS micros
    FROM topic_records
)
SELECT topic, limit_seconds,
       count(*) FILTER (micros > limit_seconds * 1000000) AS lost_records,
       count(*) AS records,
       lost_records / records AS lost_share
FROM delays, @time_limits
GROUP BY topic, limit_seconds
