WITH seeded AS (
    SELECT id, title, author, subreddit, score, num_comments FROM @latest_posts
), winners AS (
    SELECT id, title, author, subreddit, score, num_comments FROM @decoded_records
    WHERE topic = 'posts' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM seeded) THEN 'replaced' ELSE 'inserted' END AS origin
FROM winners
UNION ALL
SELECT *, 'kept' FROM seeded WHERE id NOT IN (SELECT id FROM winners)
