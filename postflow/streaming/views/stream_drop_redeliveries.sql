SELECT DISTINCT ON (msg_timestamp, msg_value)
       msg_timestamp, id, title, author, subreddit, score, num_comments
FROM @decoded_records
WHERE topic = 'posts'
