WITH posts AS (
    SELECT * FROM @flat_sightings
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, score DESC NULLS LAST, num_comments DESC NULLS LAST,
                 created_at DESC, subreddit DESC NULLS LAST) = 1
)
SELECT subreddit, timezone('UTC', created_at)::DATE AS day, count(*) AS posts,
       coalesce(sum(score), 0)::BIGINT AS score_sum,
       coalesce(sum(num_comments), 0)::BIGINT AS comment_sum
FROM posts
WHERE subreddit IS NOT NULL
GROUP BY ALL
