WITH posts AS (
    SELECT p.*, coalesce(category, 'unknown') AS category
    FROM @latest_posts AS p
    LEFT JOIN channels ON display_name = subreddit
    WHERE subreddit IS NOT NULL AND stamp IS NOT NULL
)
SELECT CASE grouping(category, subreddit, day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'channel' WHEN 3 THEN 'category' ELSE 'all' END AS grain,
       category, subreddit, day, count(*) AS posts, count(DISTINCT author) AS authors,
       coalesce(sum(score), 0)::BIGINT AS score_sum,
       coalesce(sum(num_comments), 0)::BIGINT AS comment_sum,
       avg(score) AS mean_score
FROM posts
GROUP BY ROLLUP (category, subreddit, day)
HAVING count(*) > 0
