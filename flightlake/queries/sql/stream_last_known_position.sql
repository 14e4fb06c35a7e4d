SELECT
    icao24,
    min(snapshot_time) OVER (PARTITION BY icao24) AS first_seen,
    snapshot_time AS last_seen,
    latitude,
    longitude,
    count(*) OVER (PARTITION BY icao24) AS n_rows
FROM states
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY snapshot_time DESC, latitude DESC, longitude DESC
) = 1
