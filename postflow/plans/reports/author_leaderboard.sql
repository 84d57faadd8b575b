WITH posts AS (
    SELECT *, count(subreddit) OVER (PARTITION BY author, subreddit) AS in_channel
    FROM @latest_posts WHERE author IS NOT NULL
)
SELECT author, count(*) AS posts, count(DISTINCT subreddit) AS channel_count,
       coalesce(sum(score), 0)::BIGINT AS score_sum,
       coalesce(sum(num_comments), 0)::BIGINT AS comment_sum,
       first(subreddit ORDER BY in_channel DESC, subreddit) AS main_channel,
       rank() OVER (ORDER BY score_sum DESC) AS place
FROM posts
GROUP BY author
