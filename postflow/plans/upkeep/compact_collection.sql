SELECT min(object_id) AS object_id, id, title, author, subreddit, score, num_comments,
       stamp AS processing_time, count(*) AS copies
FROM @stamped_documents
WHERE coalesce(id, title, author, subreddit) IS NOT NULL OR coalesce(score, num_comments) IS NOT NULL
GROUP BY ALL
