SELECT
    snapshot_hour,
    origin_country,
    count(*) AS n_rows,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded,
    avg(velocity) AS mean_velocity,
    max(baro_altitude) AS max_baro_altitude
FROM states
GROUP BY ALL
