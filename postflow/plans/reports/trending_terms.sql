WITH daily AS (
    SELECT day, term, count(DISTINCT id) AS posts
    FROM (SELECT day, id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS term
          FROM @earliest_posts)
    GROUP BY ALL
), rated AS (
    SELECT d.*, coalesce(sum(p.posts), 0)::BIGINT AS prior_posts,
           7 * (d.posts + 1) / (prior_posts + 7) AS lift
    FROM daily AS d
    LEFT JOIN daily AS p ON p.term = d.term AND p.day BETWEEN d.day - 7 AND d.day - 1
    WHERE d.posts >= 3
    GROUP BY d.day, d.term, d.posts
)
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY lift DESC, posts DESC, term))::INTEGER AS place,
       term, posts, prior_posts, lift
FROM rated
QUALIFY place <= 20
