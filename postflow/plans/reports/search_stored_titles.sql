WITH posts AS (
    SELECT id, title, regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS terms
    FROM @latest_posts
    WHERE len(terms) > 0
), postings AS (
    SELECT id, title, size, term, count(*) AS uses, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT id, title, len(terms) AS size, unnest(terms) AS term FROM posts)
    GROUP BY id, title, size, term
), searches AS (
    SELECT timezone('UTC', fetched_at)::DATE AS day, id AS search_id,
           list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS terms
    FROM feed_posts
    WHERE len(terms) > 0
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, id DESC, title DESC) = 1
), scored AS (
    SELECT day, search_id, id, title,
           sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * 2.2 * uses / (uses + 0.3 + 0.9 * size / mean_size)) AS relevance
    FROM (SELECT day, search_id, unnest(terms) AS term FROM searches)
    JOIN postings USING (term),
         (SELECT count(*) AS total, avg(len(terms)) AS mean_size FROM posts)
    WHERE id != search_id
    GROUP BY ALL
)
SELECT day, search_id,
       (row_number() OVER (PARTITION BY day ORDER BY round(relevance, 6) DESC, id))::INTEGER AS place,
       id, title, relevance
FROM scored
QUALIFY place <= 10
