SELECT * REPLACE (author.name AS author, subreddit.display_name AS subreddit) FROM feed_posts
