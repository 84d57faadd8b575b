WITH gaps AS (
    SELECT topic, msg_partition,
           lag(msg_offset) OVER log + 1 AS first_missing,
           msg_offset - 1 AS last_missing,
           last_missing - first_missing + 1 AS missing_offsets,
           lag(msg_timestamp) OVER log AS time_before,
           msg_timestamp AS time_after
    FROM topic_records
    WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT *, (SELECT count(DISTINCT msg_offset) FROM delivery_acks AS a
           WHERE a.topic = g.topic AND a.msg_partition = g.msg_partition AND error_code IS NULL
             AND msg_offset BETWEEN first_missing AND last_missing) AS acked_offsets
FROM gaps AS g
WHERE missing_offsets > 0
