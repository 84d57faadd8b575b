WITH posts AS (
    SELECT *, hour(timezone('UTC', created_at))::INTEGER AS hour_of_day
    FROM @flat_sightings
    WHERE score IS NOT NULL AND subreddit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, score DESC, created_at DESC, subreddit DESC) = 1
)
SELECT subreddit, hour_of_day, count(*) AS posts, median(score::DOUBLE) AS median_score,
       (rank() OVER (PARTITION BY subreddit ORDER BY median_score DESC))::INTEGER AS place
FROM posts
GROUP BY subreddit, hour_of_day
