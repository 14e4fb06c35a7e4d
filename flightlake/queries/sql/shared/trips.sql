-- Each two consecutive stops of an aircraft in different cells of one degree.
WITH places AS (
    SELECT DISTINCT
        icao24, snapshot_time,
        CAST(floor(latitude) AS INTEGER) AS lat, CAST(floor(longitude) AS INTEGER) AS lon
    FROM states
    WHERE on_ground AND icao24 IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
stops AS (
    SELECT * FROM places QUALIFY count(*) OVER (PARTITION BY icao24, snapshot_time) = 1
)
SELECT
    icao24,
    lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon, lat AS to_lat, lon AS to_lon,
    epoch(snapshot_time) - epoch(lag(snapshot_time) OVER track) AS seconds
FROM stops
WINDOW track AS (PARTITION BY icao24 ORDER BY snapshot_time)
QUALIFY from_lat <> to_lat OR from_lon <> to_lon
