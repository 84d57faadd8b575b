SELECT id, title, author, subreddit, score, num_comments
FROM @flat_sightings
WHERE subreddit = 'politics'
