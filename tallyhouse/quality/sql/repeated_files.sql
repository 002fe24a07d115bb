SELECT file_id, feed, file_name, octet_length(file_bytes) AS size_bytes,
       min(file_id) OVER same_bytes AS first_file_id, count(*) OVER same_bytes AS copies
FROM feed_files
WINDOW same_bytes AS (PARTITION BY feed, file_bytes)
QUALIFY file_id > first_file_id
