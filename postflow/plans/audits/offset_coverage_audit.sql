WITH attempts AS (
    SELECT DISTINCT * FROM consumer_batches WHERE from_offset < until_offset
), bounds AS (
    SELECT DISTINCT consumer, topic, msg_partition, unnest([from_offset, until_offset]) AS bound
    FROM attempts
), depths AS (
    SELECT consumer, topic, msg_partition, bound,
           count(*) FILTER (from_offset <= bound AND bound < until_offset) AS reads
    FROM bounds JOIN attempts USING (consumer, topic, msg_partition)
    GROUP BY ALL
), changes AS (
    SELECT * FROM depths
    QUALIFY reads IS DISTINCT FROM
            lag(reads) OVER (PARTITION BY consumer, topic, msg_partition ORDER BY bound)
)
SELECT consumer, topic, msg_partition, bound AS from_offset,
       lead(bound) OVER (PARTITION BY consumer, topic, msg_partition ORDER BY bound) AS until_offset,
       reads
FROM changes
QUALIFY until_offset IS NOT NULL AND reads != 1
