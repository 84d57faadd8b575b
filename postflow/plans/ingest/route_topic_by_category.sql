SELECT 'posts.' || regexp_replace(coalesce(category, 'other'), '[^A-Za-z0-9._-]', '_', 'g') AS topic,
       msg_timestamp, id, subreddit
FROM @decoded_records AS r
LEFT JOIN channels ON display_name = subreddit
WHERE r.topic = 'posts'
