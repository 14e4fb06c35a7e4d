SELECT *, date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS snapshot_time
FROM state_vectors
QUALIFY snapshot_time = max(snapshot_time) OVER ()
