SELECT title_key, count(*) AS posts,
       count(DISTINCT author) AS author_count, count(DISTINCT subreddit) AS channel_count,
       first(id ORDER BY stamp, id) AS first_id,
       first(subreddit ORDER BY stamp, id) AS first_subreddit,
       min(stamp) AS first_seen, max(stamp) AS last_seen
FROM @earliest_posts
WHERE title_key IS NOT NULL
GROUP BY title_key
HAVING count(*) > 1
