WITH surviving AS (
    SELECT *, EXISTS (FROM removals AS r WHERE r.author = s.author) AS author_erased
    FROM stored_posts AS s
    WHERE NOT EXISTS (FROM removals WHERE post_id = id)
)
SELECT * REPLACE (CASE WHEN NOT author_erased THEN author END AS author) FROM surviving
