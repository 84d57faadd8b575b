WITH RECURSIVE pushes AS (
    SELECT DISTINCT author, epoch_us(created_at) AS micros,
           nullif(trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS title_key
    FROM @flat_sightings
), linked AS (
    SELECT a.author, b.author AS other
    FROM pushes AS a JOIN pushes AS b USING (title_key)
    WHERE a.author != b.author AND abs(a.micros - b.micros) <= 600000000
    GROUP BY ALL
    HAVING count(DISTINCT title_key) >= 2
), reachable AS (
    SELECT author, other FROM linked
    UNION
    SELECT r.author, l.other FROM reachable AS r JOIN linked AS l ON l.author = r.other
)
SELECT author, min(other) AS ring, count(*) AS ring_size,
       (SELECT count(*) FROM linked AS l WHERE l.author = r.author) AS links
FROM reachable AS r
GROUP BY author
