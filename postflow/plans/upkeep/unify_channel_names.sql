WITH names AS (
    SELECT name, bool_or(listed) AS listed, count(*) FILTER (NOT listed) AS uses
    FROM (SELECT subreddit AS name, false AS listed FROM stored_posts
          UNION ALL
          SELECT display_name, true FROM channels)
    GROUP BY name
), spellings AS (
    SELECT name, CASE WHEN listed THEN name ELSE first(name) OVER (
               PARTITION BY trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ')
               ORDER BY listed DESC, uses DESC, name) END AS proper
    FROM names
)
SELECT s.* REPLACE (proper AS subreddit), nullif(name, proper) AS stored_as
FROM stored_posts AS s
LEFT JOIN spellings ON name = subreddit
