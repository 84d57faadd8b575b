WITH posts AS (SELECT DISTINCT author, id, created_at FROM @flat_sightings)
SELECT p.*, count(*) AS recent_posts, min(r.created_at) AS burst_start
FROM posts AS p
JOIN posts AS r ON r.author = p.author AND r.created_at <= p.created_at
               AND r.created_at > p.created_at - INTERVAL 600 SECOND
GROUP BY ALL
HAVING count(*) >= 5
