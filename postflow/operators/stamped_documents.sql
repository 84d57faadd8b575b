SELECT *, coalesce(processing_time, time_stamp) AS stamp, timezone('UTC', stamp)::DATE AS day
FROM stored_posts
