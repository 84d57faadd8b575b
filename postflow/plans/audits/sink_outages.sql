WITH attempts AS (
    SELECT *, bool_and(outcome = 'failed') OVER (PARTITION BY consumer, batch_id) AS lost
    FROM (SELECT DISTINCT * FROM consumer_batches WHERE outcome IN ('written', 'failed'))
), runs AS (
    SELECT *, dense_rank() OVER (PARTITION BY consumer ORDER BY batch_id)
            - dense_rank() OVER (PARTITION BY consumer, lost ORDER BY batch_id) AS run
    FROM attempts
)
SELECT consumer, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT batch_id) AS batches,
       min(batch_time) AS started_at, max(batch_time) AS ended_at,
       sum(greatest(until_offset - from_offset, 0))::BIGINT AS skipped_offsets
FROM runs
WHERE lost
GROUP BY consumer, run
