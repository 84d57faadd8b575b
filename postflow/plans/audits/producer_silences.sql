WITH pauses AS (
    SELECT topic,
           lag(msg_timestamp) OVER (PARTITION BY topic ORDER BY msg_timestamp) AS silent_from,
           msg_timestamp AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM topic_records
    QUALIFY silent_seconds > 600
)
SELECT *, (SELECT count(DISTINCT id) FROM feed_posts
           WHERE created_at > silent_from AND created_at < silent_until) AS posts_created
FROM pauses
