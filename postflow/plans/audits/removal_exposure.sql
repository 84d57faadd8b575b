WITH first_notices AS (
    SELECT * FROM removals
    WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY noticed_at, removal_id) = 1
), posts AS (
    SELECT reason, count(id) AS documents, bool_or(stamp > noticed_at) AS came_back,
           max(epoch_us(noticed_at) - epoch_us(stamp)) FILTER (stamp <= noticed_at) AS micros
    FROM first_notices LEFT JOIN @stamped_documents ON id = post_id
    GROUP BY post_id, reason
)
SELECT reason, count(*) AS removed_posts, count(*) FILTER (documents > 0) AS stored_count,
       count(*) FILTER (came_back) AS stored_after_notice,
       sum(micros)::DOUBLE / count(micros) / 3.6e9 AS mean_hours, max(micros) / 3.6e9 AS max_hours
FROM posts
GROUP BY reason
