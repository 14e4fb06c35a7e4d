SELECT
    from_lat, from_lon, to_lat, to_lon,
    count(*) AS n_trips,
    count(DISTINCT icao24) AS n_aircraft,
    median(seconds) AS median_seconds
FROM trips
GROUP BY ALL
