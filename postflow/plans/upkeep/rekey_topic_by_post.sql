SELECT id, topic AS source_topic, msg_partition AS source_partition, msg_offset AS source_offset,
       msg_timestamp, octet_length(msg_value)::INTEGER AS payload_bytes
FROM @decoded_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY msg_timestamp DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
