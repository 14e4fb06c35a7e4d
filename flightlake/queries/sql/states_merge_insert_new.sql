SELECT * FROM state_vectors
UNION ALL
SELECT b.*
FROM state_backfill b
ANTI JOIN states s
    ON s.icao24 IS NOT DISTINCT FROM b.icao24
    AND s.snapshot_time = date_trunc('second', coalesce(b.server_timestamp, b.extraction_timestamp))
