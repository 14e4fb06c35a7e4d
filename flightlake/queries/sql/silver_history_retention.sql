SELECT 'archive' AS stored_in, * FROM states WHERE snapshot_hour < '2024-03-01-00'
UNION ALL
SELECT 'silver', *
FROM states
QUALIFY snapshot_hour >= '2024-03-01-00'
     OR snapshot_time = max(snapshot_time) OVER (PARTITION BY snapshot_hour, icao24)
