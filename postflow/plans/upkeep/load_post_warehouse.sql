SELECT object_id, id,
       if(stamp < TIMESTAMPTZ '2025-04-14 00:00:00+00', 1, 2) AS load_no,
       day, author, subreddit, category,
       display_name IS NOT NULL AS listed,
       score, num_comments
FROM @stamped_documents
LEFT JOIN channels ON display_name = subreddit
WHERE id IS NOT NULL
