WITH snapshots AS (
    SELECT snapshot_time, list_distinct(list(icao24)) AS present FROM states GROUP BY snapshot_time
),
pairs AS (
    SELECT
        *,
        lag(present, 1, []) OVER (ORDER BY snapshot_time) AS earlier,
        lag(snapshot_time) OVER (ORDER BY snapshot_time) AS earlier_time
    FROM snapshots
)
SELECT
    snapshot_time,
    len(present) AS n_aircraft,
    len(present) - len(list_intersect(present, earlier)) AS appeared,
    len(earlier) - len(list_intersect(present, earlier)) AS vanished,
    CAST(epoch(snapshot_time) - epoch(earlier_time) AS BIGINT) AS gap_seconds
FROM pairs
