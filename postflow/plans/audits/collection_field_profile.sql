WITH cells AS (
    SELECT day,
           unnest(['id', 'title', 'author', 'subreddit', 'score', 'num_comments']) AS field_name,
           unnest([id, title, author, subreddit, score::VARCHAR, num_comments::VARCHAR]) AS cell
    FROM @stamped_documents
)
SELECT day, field_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')) AS blank_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
