SELECT topic, timezone('UTC', msg_timestamp)::DATE AS day,
       count(*) AS archived_records,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS archived_bytes,
       count(*) AS stored_rows,
       count(DISTINCT id) AS stored_ids
FROM @decoded_records
GROUP BY ALL
