WITH daily AS (
    SELECT subreddit, day, count(*) AS posts
    FROM @earliest_posts WHERE subreddit IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.posts), 0) / 14 AS baseline_mean, coalesce(max(b.posts), 0) AS baseline_max
FROM daily AS d
LEFT JOIN daily AS b ON b.subreddit = d.subreddit AND b.day BETWEEN d.day - 14 AND d.day - 1
WHERE d.day >= (SELECT min(day) + 14 FROM daily) AND d.posts >= 5
GROUP BY d.subreddit, d.day, d.posts
HAVING 14 * d.posts > 3 * coalesce(sum(b.posts), 0)
