SELECT msg_partition, msg_offset, id, title, author, subreddit, score, num_comments, run_no
FROM @drilled_records
