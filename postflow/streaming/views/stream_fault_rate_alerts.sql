WITH windowed AS (
    SELECT topic, payload_state,
           time_bucket(INTERVAL 15 MINUTE, msg_timestamp)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM @decoded_records
)
SELECT topic, window_start, count(*) AS records,
       count(*) FILTER (payload_state = 'empty') AS empty_count,
       count(*) FILTER (payload_state = 'malformed') AS malformed_count,
       count(*) FILTER (payload_state = 'mistyped') AS mistyped_count,
       count(*) FILTER (payload_state != 'ok') > greatest(1, count(*) / 10) AS alert
FROM windowed
GROUP BY ALL
