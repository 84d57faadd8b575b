WITH records AS (
    SELECT *, timezone('UTC', msg_timestamp)::DATE AS day FROM topic_records
), day_ends AS (
    SELECT *, (SELECT max(until_offset) FROM consumer_batches AS b
               WHERE b.consumer = c.consumer AND b.topic = c.topic
                 AND b.msg_partition = d.msg_partition AND outcome IN ('written', 'failed')
                 AND timezone('UTC', batch_time)::DATE <= d.day) AS committed_offset
    FROM (SELECT DISTINCT consumer, topic FROM consumer_batches) AS c
    JOIN (SELECT DISTINCT topic, msg_partition, day FROM records) AS d USING (topic)
)
SELECT e.*, count(msg_offset) AS pending_records, min(msg_timestamp) AS oldest_pending
FROM day_ends AS e
LEFT JOIN records AS r ON r.topic = e.topic AND r.msg_partition = e.msg_partition
                      AND r.day <= e.day AND msg_offset >= coalesce(committed_offset, msg_offset)
GROUP BY ALL
