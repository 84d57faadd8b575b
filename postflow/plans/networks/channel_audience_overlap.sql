WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS authors
    FROM (SELECT DISTINCT subreddit, author FROM stored_posts
          WHERE subreddit IS NOT NULL AND author IS NOT NULL)
)
SELECT a.subreddit AS channel_a, b.subreddit AS channel_b,
       a.authors AS authors_a, b.authors AS authors_b, count(*) AS shared_authors,
       count(*) / (a.authors + b.authors - count(*)) AS overlap
FROM audiences AS a
JOIN audiences AS b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.authors, b.authors
HAVING count(*) >= 2
