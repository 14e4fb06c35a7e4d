WITH moments AS (
    SELECT icao24, snapshot_time, count(DISTINCT (latitude, longitude)) AS positions
    FROM states
    WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
)
SELECT
    icao24,
    count(*) AS n_snapshots,
    count(*) FILTER (positions > 1) AS n_conflicts,
    max(positions) AS max_positions,
    min(snapshot_time) FILTER (positions > 1) AS first_conflict,
    max(snapshot_time) FILTER (positions > 1) AS last_conflict
FROM moments
GROUP BY icao24
HAVING n_conflicts > 0
