SELECT msg_partition, msg_offset, id, title, author, subreddit, score, num_comments,
       count(*) OVER () AS batch_rows
FROM @decoded_records
WHERE topic = 'posts'
ORDER BY msg_partition, msg_offset
LIMIT 20
