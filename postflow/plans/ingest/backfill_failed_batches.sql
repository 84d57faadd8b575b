SELECT topic, msg_partition, msg_offset, min(batch_id) AS batch_id,
       id, title, author, subreddit, score, num_comments
FROM @decoded_records
JOIN consumer_batches USING (topic, msg_partition)
WHERE consumer = 'main' AND outcome IN ('written', 'failed')
  AND from_offset <= msg_offset AND msg_offset < until_offset
GROUP BY ALL
HAVING bool_and(outcome = 'failed')
