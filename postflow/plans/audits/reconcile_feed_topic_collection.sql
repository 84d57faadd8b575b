SELECT id,
       coalesce(f.n, 0) AS feed_rows, coalesce(t.n, 0) AS topic_rows, coalesce(s.n, 0) AS stored_rows,
       CASE WHEN t.n IS NULL AND s.n IS NULL THEN 'not_published'
            WHEN s.n IS NULL THEN 'not_stored'
            WHEN f.n IS NULL AND t.n IS NULL THEN 'stored_only'
            ELSE 'stored' END AS status
FROM (SELECT id, count(*) AS n FROM feed_posts GROUP BY id) AS f
FULL JOIN (SELECT id, count(*) AS n FROM @decoded_records GROUP BY id) AS t USING (id)
FULL JOIN (SELECT id, count(*) AS n FROM stored_posts GROUP BY id) AS s USING (id)
WHERE id IS NOT NULL
