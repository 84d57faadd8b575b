SELECT topic, msg_partition, msg_offset, msg_timestamp, payload_state,
       id, title, author, subreddit, score, num_comments
FROM @decoded_records
