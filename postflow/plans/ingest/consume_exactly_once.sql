SELECT msg_partition, msg_offset, id, title, author, subreddit, score, num_comments
FROM @decoded_records
WHERE topic = 'posts'
