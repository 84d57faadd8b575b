WITH latencies AS (
    SELECT timezone('UTC', fetched)::DATE AS day,
           (SELECT min(epoch_us(stamp)) - epoch_us(fetched) FROM @stamped_documents AS s
            WHERE s.id = f.id AND stamp >= fetched) / 1e6 AS seconds
    FROM (SELECT id, min(fetched_at) AS fetched FROM feed_posts GROUP BY id) AS f
), days AS (
    SELECT day, count(*) AS posts, count(seconds) AS n, list(seconds ORDER BY seconds) AS sorted
    FROM latencies GROUP BY day
)
SELECT day, posts, n AS stored_count,
       sorted[ceil(50 * n / 100)::BIGINT] AS p50_seconds,
       sorted[ceil(95 * n / 100)::BIGINT] AS p95_seconds,
       sorted[ceil(99 * n / 100)::BIGINT] AS p99_seconds,
       sorted[n] AS max_seconds
FROM days
