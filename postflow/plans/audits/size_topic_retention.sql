WITH waits AS (
    SELECT c.consumer, r.topic,
           epoch_us(coalesce(min(batch_time), (SELECT max(msg_timestamp) FROM topic_records)))
               - epoch_us(min(r.msg_timestamp)) AS micros
    FROM topic_records AS r
    JOIN (SELECT DISTINCT consumer, topic FROM consumer_batches) AS c ON c.topic = r.topic
    LEFT JOIN (FROM consumer_batches WHERE outcome IN ('written', 'failed')) AS b
        ON b.consumer = c.consumer AND b.topic = r.topic AND b.msg_partition = r.msg_partition
        AND from_offset <= msg_offset AND msg_offset < until_offset
    GROUP BY c.consumer, r.topic, r.msg_partition, msg_offset
)
SELECT consumer, topic, limit_seconds,
       count(*) FILTER (micros > limit_seconds * 1000000) AS lost_records,
       count(*) AS records,
       lost_records / records AS lost_share
FROM waits, @time_limits
GROUP BY consumer, topic, limit_seconds
