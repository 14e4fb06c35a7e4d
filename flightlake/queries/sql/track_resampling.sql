WITH points AS (
    SELECT
        icao24, time_position AS t, min(latitude) AS lat, min(longitude) AS lon,
        max(baro_altitude) FILTER (isfinite(baro_altitude)) AS alt
    FROM state_vectors
    WHERE icao24 IS NOT NULL AND time_position BETWEEN 1 AND 9223372036
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
    HAVING count(DISTINCT (latitude, longitude)) = 1
),
links AS (
    SELECT
        *,
        lag(t) OVER track AS t0, lag(lat) OVER track AS lat0,
        lag(lon) OVER track AS lon0, lag(alt) OVER track AS alt0
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY t)
    QUALIFY t - t0 <= 1800 AND 0.4 * (t - t0) >= 2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat - lat0) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2
    )))
),
ticks AS (
    SELECT
        *,
        (tick - t0) / (t - t0) AS part,
        lon0 + (lon - lon0 - 360 * ceil((lon - lon0 - 180) / 360)) * part AS east
    FROM (SELECT *, unnest(range(t0 // 60 * 60 + 60, t, 60)) AS tick FROM links)
)
SELECT
    icao24, to_timestamp(t) AS grid_time, lat AS latitude, lon AS longitude,
    alt AS baro_altitude, CAST(0 AS BIGINT) AS gap_seconds
FROM points
WHERE t % 60 = 0
UNION ALL
SELECT
    icao24, to_timestamp(tick), lat0 + (lat - lat0) * part,
    east - 360 * floor((east + 180) / 360), alt0 + (alt - alt0) * part, t - t0
FROM ticks
