SELECT s.id, fetched_at, count(msg_timestamp) AS matches, min(msg_timestamp) AS first_sent
FROM (SELECT DISTINCT id, fetched_at FROM feed_posts) AS s
LEFT JOIN @decoded_records AS r
       ON r.id = s.id AND msg_timestamp BETWEEN fetched_at AND fetched_at + INTERVAL 60 SECOND
GROUP BY ALL
