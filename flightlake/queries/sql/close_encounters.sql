WITH points AS (
    SELECT DISTINCT snapshot_time, icao24, latitude, longitude, baro_altitude
    FROM states
    WHERE NOT on_ground AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
-- Two kilometres are less than a fiftieth of a degree of latitude.
strips AS (
    SELECT *, floor(latitude * 50) + unnest([-1, 0, 1]) AS strip FROM points
),
pairs AS (
    SELECT
        a.snapshot_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
        ))) AS km
    FROM points a
    JOIN strips b ON a.snapshot_time = b.snapshot_time AND floor(a.latitude * 50) = b.strip
    WHERE a.icao24 < b.icao24 AND abs(a.baro_altitude - b.baro_altitude) <= 150
)
SELECT snapshot_time, icao24_a, icao24_b, min(km) AS distance_km
FROM pairs
WHERE km <= 2
GROUP BY ALL
