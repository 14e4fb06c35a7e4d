WITH hours AS (
    SELECT strftime(
        unnest(generate_series(
            date_trunc('hour', timezone('UTC', min(snapshot_time))),
            timezone('UTC', max(snapshot_time)),
            INTERVAL 1 HOUR
        )),
        '%Y-%m-%d-%H'
    ) AS snapshot_hour
    FROM states
)
SELECT
    snapshot_hour,
    count(snapshot_time) AS n_rows,
    count(DISTINCT snapshot_time) AS n_snapshots,
    count(DISTINCT icao24) AS n_aircraft,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded,
    avg(velocity) AS mean_velocity,
    avg(baro_altitude) AS mean_baro_altitude,
    n_aircraft - lag(n_aircraft) OVER (ORDER BY snapshot_hour) AS aircraft_change
FROM hours
LEFT JOIN states USING (snapshot_hour)
GROUP BY snapshot_hour
