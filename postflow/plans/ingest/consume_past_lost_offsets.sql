WITH records AS (
    SELECT * FROM @decoded_records WHERE topic = 'posts'
), starts AS (
    SELECT name AS consumer, msg_partition,
           coalesce((SELECT max(until_offset) FROM consumer_batches AS b
                     WHERE b.consumer = name AND b.topic = 'posts'
                       AND b.msg_partition = p.msg_partition AND outcome IN ('written', 'failed')),
                    lowest) AS start_offset
    FROM (SELECT unnest(['main', 'standby']) AS name, msg_partition, min(msg_offset) AS lowest
          FROM records GROUP BY msg_partition) AS p
)
SELECT consumer, s.msg_partition, start_offset,
       coalesce(max(msg_offset) + 1, start_offset) AS next_offset,
       count(msg_offset) AS stored_rows,
       count(id) AS rows_with_id,
       next_offset - start_offset - stored_rows AS lost_offsets
FROM starts AS s
LEFT JOIN records AS r ON r.msg_partition = s.msg_partition AND msg_offset >= start_offset
GROUP BY consumer, s.msg_partition, start_offset
