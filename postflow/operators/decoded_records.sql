-- Each record with its six post fields and the state of its payload.
WITH members AS (
    SELECT *, list_reverse(json_keys(doc)) AS keys, list_reverse(json_extract(doc, '$.*')) AS vals
    FROM @payload_objects
), sent AS (
    SELECT * EXCLUDE (keys, vals),
           vals[list_position(keys, 'id')] ->> '$' AS id,
           vals[list_position(keys, 'title')] ->> '$' AS title,
           vals[list_position(keys, 'author')] ->> '$' AS author,
           vals[list_position(keys, 'subreddit')] ->> '$' AS subreddit,
           nullif(vals[list_position(keys, 'score')]::VARCHAR, 'null') AS sent_score,
           nullif(vals[list_position(keys, 'num_comments')]::VARCHAR, 'null') AS sent_comments
    FROM members
), typed AS (
    SELECT *,
           try_cast(regexp_extract(sent_score, '^-?[0-9]+$') AS INTEGER) AS score,
           try_cast(regexp_extract(sent_comments, '^-?[0-9]+$') AS INTEGER) AS num_comments
    FROM sent
)
SELECT * EXCLUDE (sent_score, sent_comments),
       CASE WHEN text IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN (sent_score IS NOT NULL AND score IS NULL)
              OR (sent_comments IS NOT NULL AND num_comments IS NULL) THEN 'mistyped'
            ELSE 'ok' END AS payload_state
FROM typed
