SELECT topic, msg_partition, msg_offset, msg_timestamp,
       epoch_us(max(msg_timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))
           - epoch_us(msg_timestamp) AS late_micros,
       CASE WHEN late_micros > 600000000 THEN 'late' ELSE 'on_time' END AS destination
FROM topic_records
