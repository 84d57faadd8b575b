WITH observed AS (
    SELECT * FROM @stamped_documents
    WHERE id IS NOT NULL AND stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, stamp ORDER BY object_id DESC) = 1
), compared AS (
    SELECT *, row_number() OVER w = 1
              OR score IS DISTINCT FROM lag(score) OVER w
              OR num_comments IS DISTINCT FROM lag(num_comments) OVER w AS opens
    FROM observed WINDOW w AS (PARTITION BY id ORDER BY stamp)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY stamp))::INTEGER AS version_no
    FROM compared
)
SELECT id, version_no, score, num_comments, min(stamp) AS valid_from,
       lead(min(stamp)) OVER (PARTITION BY id ORDER BY version_no) AS valid_until,
       count(*) AS observations
FROM numbered
GROUP BY id, version_no, score, num_comments
