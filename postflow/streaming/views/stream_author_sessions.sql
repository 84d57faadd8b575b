WITH paused AS (
    SELECT *, epoch_us(created_at)
              - epoch_us(lag(created_at) OVER (PARTITION BY author ORDER BY created_at)) AS pause
    FROM @flat_sightings WHERE author IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
              OVER (PARTITION BY author ORDER BY created_at) AS session_no
    FROM paused
)
SELECT author, min(created_at) AS session_start, max(created_at) AS session_end,
       count(DISTINCT id) AS posts, count(DISTINCT subreddit) AS channel_count
FROM numbered
GROUP BY author, session_no
