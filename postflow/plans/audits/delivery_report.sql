WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY topic, msg_partition, error_code) AS alike
    FROM (SELECT DISTINCT * FROM delivery_acks)
)
SELECT topic, msg_partition,
       count(*) - count(error_code) AS delivered,
       count(error_code) AS failed,
       count(DISTINCT post_id) FILTER (error_code IS NULL) AS delivered_posts,
       min(msg_offset) FILTER (error_code IS NULL) AS first_offset,
       max(msg_offset) FILTER (error_code IS NULL) AS last_offset,
       count(error_code) / count(*) AS failure_rate,
       first(error_code ORDER BY alike DESC, error_code) FILTER (error_code IS NOT NULL) AS top_error
FROM reports
GROUP BY ALL
