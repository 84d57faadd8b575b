WITH surviving AS (
    SELECT *, EXISTS (FROM removals AS r WHERE r.author = d.author) AS author_erased
    FROM @decoded_records AS d
    WHERE topic = 'posts' AND NOT EXISTS (FROM removals WHERE post_id = id)
)
SELECT msg_partition, msg_offset, id, title, CASE WHEN NOT author_erased THEN author END AS author,
       subreddit, score, num_comments, author_erased
FROM surviving
