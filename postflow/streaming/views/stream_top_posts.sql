WITH posts AS (
    SELECT * FROM @decoded_records
    WHERE id IS NOT NULL AND subreddit IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY msg_timestamp DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id))::INTEGER AS place,
       id, title, score, msg_timestamp AS as_of
FROM posts
QUALIFY place <= 5
