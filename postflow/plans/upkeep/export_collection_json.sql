SELECT * EXCLUDE (stamp, day), coalesce(day::VARCHAR, 'unknown') AS export_day
FROM @stamped_documents
