SELECT subreddit, date_trunc('week', day)::DATE AS week_start,
       (row_number() OVER (PARTITION BY subreddit, week_start
                           ORDER BY score DESC, num_comments DESC NULLS LAST, id))::INTEGER AS place,
       id, title, author, score, num_comments
FROM @latest_posts
WHERE subreddit IS NOT NULL AND score IS NOT NULL AND stamp IS NOT NULL
QUALIFY place <= 10
