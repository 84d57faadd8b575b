WITH saved AS (
    SELECT topic, msg_partition, max(until_offset) AS start_offset
    FROM consumer_batches
    WHERE consumer = 'main' AND outcome IN ('written', 'failed')
    GROUP BY ALL
)
SELECT topic, msg_partition,
       row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS mirror_offset,
       msg_offset AS source_offset,
       msg_timestamp,
       md5(msg_value) AS payload_md5,
       topic = 'posts' AND (msg_offset < start_offset) IS NOT TRUE AS stored,
       if(stored, id, NULL) AS stored_id
FROM @decoded_records
LEFT JOIN saved USING (topic, msg_partition)
