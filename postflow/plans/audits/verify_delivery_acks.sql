SELECT topic, timezone('UTC', reported_at)::DATE AS day,
       CASE WHEN msg_partition IS NULL OR msg_offset IS NULL THEN 'no_position'
            WHEN payload_state IS NULL AND msg_offset < lowest THEN 'expired'
            WHEN payload_state IS NULL THEN 'missing'
            WHEN id IS NULL THEN 'unreadable'
            WHEN id = post_id THEN 'confirmed'
            ELSE 'other_post' END AS verdict,
       count(*) AS reports,
       count(DISTINCT post_id) AS posts
FROM (SELECT DISTINCT * FROM delivery_acks)
LEFT JOIN @decoded_records USING (topic, msg_partition, msg_offset)
LEFT JOIN (SELECT topic, msg_partition, min(msg_offset) AS lowest FROM topic_records GROUP BY ALL)
    USING (topic, msg_partition)
WHERE error_code IS NULL
GROUP BY ALL
