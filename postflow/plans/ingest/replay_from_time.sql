SELECT msg_partition, msg_offset, msg_timestamp, id, title, author, subreddit, score, num_comments
FROM @decoded_records
WHERE topic = 'posts'
QUALIFY max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
        >= TIMESTAMPTZ '2025-04-14 18:00:00+00'
