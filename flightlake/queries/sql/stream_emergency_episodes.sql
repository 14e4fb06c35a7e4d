WITH reports AS (
    SELECT DISTINCT icao24, squawk, snapshot_time
    FROM states
    WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
),
gaps AS (
    SELECT *, epoch(snapshot_time) - epoch(lag(snapshot_time) OVER track) AS gap
    FROM reports
    WINDOW track AS (PARTITION BY icao24, squawk ORDER BY snapshot_time)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER track AS episode
    FROM gaps
    WINDOW track AS (PARTITION BY icao24, squawk ORDER BY snapshot_time)
)
SELECT
    icao24, squawk,
    min(snapshot_time) AS start_time, max(snapshot_time) AS end_time, count(*) AS n_snapshots
FROM numbered
GROUP BY icao24, squawk, episode
