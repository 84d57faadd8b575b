WITH members AS (
    SELECT *, list_reverse(json_keys(doc)) AS keys,
           CASE WHEN run_no = 2 THEN list_reverse(json_extract(doc, '$.*')) END AS vals
    FROM @drilled_records
)
SELECT msg_partition, msg_offset, run_no, id, title, author, subreddit, score, num_comments,
       vals[list_position(keys, 'flair')] ->> '$' AS flair,
       CASE vals[list_position(keys, 'over_18')]::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS over_18
FROM members
