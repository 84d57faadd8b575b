WITH failed AS (
    SELECT topic, post_id AS id, count(*) AS failures
    FROM (SELECT DISTINCT * FROM delivery_acks)
    GROUP BY ALL
    HAVING count(*) = count(error_code)
), latest AS (
    SELECT * FROM @flat_sightings
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, score DESC NULLS LAST, num_comments DESC NULLS LAST,
                 title DESC NULLS LAST, author DESC NULLS LAST, subreddit DESC NULLS LAST) = 1
)
SELECT topic, id, failures, fetched_at IS NOT NULL AS resent,
       title, author, subreddit, score, num_comments
FROM failed LEFT JOIN latest USING (id)
