-- The records that the drills consume, with the run and the batch that each arrives in.
SELECT *,
       CASE WHEN msg_offset <= (min(msg_offset) OVER log + max(msg_offset) OVER log) // 2
            THEN 1 ELSE 2 END AS run_no,
       (3 * (msg_offset - min(msg_offset) OVER log)
            // (max(msg_offset) OVER log - min(msg_offset) OVER log + 1))::INTEGER AS batch_no
FROM @decoded_records
WHERE topic = 'posts'
WINDOW log AS (PARTITION BY msg_partition)
