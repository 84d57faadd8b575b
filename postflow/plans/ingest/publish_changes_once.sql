SELECT DISTINCT id AS message_key, id, title, author, subreddit, score, num_comments
FROM @flat_sightings
WHERE subreddit IN (SELECT display_name FROM channels WHERE watched)
