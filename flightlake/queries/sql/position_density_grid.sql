SELECT
    CAST(least(floor(latitude), 89) AS INTEGER) AS cell_lat,
    CAST(least(floor(longitude), 179) AS INTEGER) AS cell_lon,
    count(*) AS n_rows,
    count(DISTINCT icao24) AS n_aircraft,
    count(*) FILTER (on_ground) AS grounded,
    avg(baro_altitude) AS mean_baro_altitude
FROM states
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
