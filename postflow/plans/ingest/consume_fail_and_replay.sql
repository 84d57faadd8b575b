WITH stored AS (
    SELECT msg_partition, msg_offset, batch_no, id, title, author, subreddit, score, num_comments
    FROM @drilled_records
)
SELECT * FROM stored
UNION ALL
SELECT * FROM stored WHERE batch_no = 1
