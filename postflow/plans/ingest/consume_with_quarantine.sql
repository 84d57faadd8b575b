WITH records AS (
    SELECT *, payload_state IN ('malformed', 'mistyped') AS corrupt
    FROM @decoded_records WHERE topic = 'posts'
)
SELECT msg_partition, msg_offset, 'quarantine' AS destination, payload_state AS fault,
       octet_length(msg_value)::INTEGER AS payload_bytes
FROM records WHERE corrupt
UNION ALL BY NAME
SELECT msg_partition, msg_offset, 'collection' AS destination,
       id, title, author, subreddit, score, num_comments
FROM records WHERE NOT corrupt
