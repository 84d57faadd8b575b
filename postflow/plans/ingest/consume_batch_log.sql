SELECT batch_no,
       count(msg_offset) AS record_count,
       count(msg_offset) FILTER (coalesce(id, title, author, subreddit) IS NULL
                                 AND coalesce(score, num_comments) IS NULL) AS all_null_count,
       CASE WHEN record_count > 0 THEN 'written' ELSE 'skipped' END AS status,
       (sum(count(msg_offset)) OVER (ORDER BY batch_no))::BIGINT AS stored_total
FROM (VALUES (0), (1), (2), (3)) AS batches (batch_no)
LEFT JOIN @drilled_records USING (batch_no)
GROUP BY batch_no
