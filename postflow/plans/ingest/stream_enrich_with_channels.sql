SELECT msg_partition, msg_offset, id, title, author, subreddit, score, num_comments,
       display_name IS NOT NULL AS listed, category, subscribers,
       CASE WHEN subscribers > 0 THEN 1000 * score::DOUBLE / subscribers END AS score_per_thousand
FROM @decoded_records
LEFT JOIN channels ON display_name = subreddit
WHERE topic = 'posts'
