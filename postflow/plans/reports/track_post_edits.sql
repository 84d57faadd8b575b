WITH seen AS (
    SELECT * FROM @flat_sightings
    QUALIFY row_number() OVER (
        PARTITION BY id, fetched_at
        ORDER BY title DESC NULLS LAST, author DESC NULLS LAST, subreddit DESC NULLS LAST) = 1
), fields AS (
    SELECT id, fetched_at, unnest(['title', 'author', 'subreddit']) AS field_name,
           unnest([title, author, subreddit]) AS new_value
    FROM seen
)
SELECT id, lag(fetched_at) OVER w AS unchanged_at, fetched_at AS noticed_at,
       field_name, lag(new_value) OVER w AS old_value, new_value
FROM fields
WINDOW w AS (PARTITION BY id, field_name ORDER BY fetched_at)
QUALIFY unchanged_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
