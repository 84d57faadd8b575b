SELECT msg_partition, msg_offset, batch_no, id, title, author, subreddit, score, num_comments
FROM @drilled_records
WHERE batch_no != 1
