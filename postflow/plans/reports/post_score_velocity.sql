WITH seen AS (
    SELECT id, epoch_us(fetched_at) AS micros, max(score) AS score
    FROM feed_posts WHERE score IS NOT NULL GROUP BY ALL
), rated AS (
    SELECT *, (score::BIGINT - lag(score) OVER w) / ((micros - lag(micros) OVER w) / 3.6e9) AS rate
    FROM seen WINDOW w AS (PARTITION BY id ORDER BY micros)
)
SELECT id, count(*) AS sightings,
       arg_min(score, micros) AS first_score, arg_max(score, micros) AS last_score,
       (last_score::BIGINT - first_score) / ((max(micros) - min(micros)) / 3.6e9) AS overall_rate,
       max(rate) AS peak_rate
FROM rated
GROUP BY id
HAVING count(*) > 1
