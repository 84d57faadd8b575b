SELECT subreddit, time_bucket(INTERVAL 1 HOUR, msg_timestamp) AS window_start,
       count(*) AS messages, count(DISTINCT id) AS posts, max(score) AS max_score
FROM @decoded_records
WHERE subreddit IS NOT NULL
GROUP BY ALL
