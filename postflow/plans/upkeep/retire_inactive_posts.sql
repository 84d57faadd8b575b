WITH seen AS (
    SELECT * EXCLUDE (stamp, day),
           if(id IS NULL, stamp, max(stamp) OVER (PARTITION BY id)) AS last_seen
    FROM @stamped_documents
)
SELECT *,
       if(last_seen < TIMESTAMPTZ '2025-03-24 00:00:00+00', 'archive', 'live') AS tier,
       CASE WHEN last_seen < TIMESTAMPTZ '2025-03-17 00:00:00+00' THEN 1
            WHEN last_seen < TIMESTAMPTZ '2025-03-24 00:00:00+00' THEN 2 END AS moved_in_run
FROM seen
