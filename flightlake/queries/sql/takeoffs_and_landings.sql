WITH statuses AS (
    SELECT icao24, snapshot_time, any_value(on_ground) AS grounded
    FROM states
    WHERE icao24 IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT on_ground) = 1
)
SELECT
    icao24,
    snapshot_time AS event_time,
    if(grounded, 'landing', 'takeoff') AS event_kind,
    CAST(epoch(snapshot_time) - epoch(lag(snapshot_time) OVER track) AS BIGINT) AS gap_seconds
FROM statuses
WINDOW track AS (PARTITION BY icao24 ORDER BY snapshot_time)
QUALIFY grounded <> lag(grounded) OVER track AND gap_seconds <= 1800
