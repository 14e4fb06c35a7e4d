WITH points AS (
    SELECT DISTINCT icao24, time_position, latitude, longitude
    FROM state_vectors
    WHERE icao24 IS NOT NULL AND time_position BETWEEN 1 AND 9223372036
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
steps AS (
    SELECT
        icao24,
        CAST(timezone('UTC', to_timestamp(time_position)) AS DATE) AS flight_date,
        time_position - lag(time_position) OVER track AS seconds,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(latitude - lag(latitude) OVER track) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
            * sin(radians(longitude - lag(longitude) OVER track) / 2) ** 2
        ))) AS km
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position, latitude, longitude)
    QUALIFY seconds <= 1800
)
SELECT
    icao24,
    flight_date,
    count(*) AS n_steps,
    count(*) FILTER (km > 0.4 * seconds) AS n_jumps,
    coalesce(sum(km) FILTER (km <= 0.4 * seconds), 0) AS distance_km
FROM steps
GROUP BY ALL
