WITH classed AS (
    SELECT topic, timezone('UTC', msg_timestamp)::DATE AS day,
           CASE WHEN id IS NULL THEN 'without_id'
                WHEN row_number() OVER (PARTITION BY topic, msg_value
                                        ORDER BY msg_timestamp, msg_partition, msg_offset) > 1
                    THEN 'repeat'
                WHEN row_number() OVER (PARTITION BY topic, id
                                        ORDER BY msg_timestamp, msg_partition, msg_offset) > 1
                    THEN 'update'
                ELSE 'first' END AS kind
    FROM @decoded_records
)
SELECT topic, day, count(*) AS records,
       count(*) FILTER (kind = 'without_id') AS without_id,
       count(*) FILTER (kind = 'repeat') AS repeats,
       count(*) FILTER (kind = 'update') AS updates,
       count(*) FILTER (kind = 'first') AS first_sends
FROM classed
GROUP BY ALL
