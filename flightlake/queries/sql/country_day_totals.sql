SELECT
    ['day_country', 'day', 'country', 'total'][1 + grouping(snapshot_date, origin_country)]
        AS grain,
    snapshot_date,
    origin_country,
    count(*) AS n_rows,
    count(DISTINCT icao24) AS n_aircraft,
    100 * count(*) FILTER (NOT on_ground) / count(*) AS airborne_pct,
    avg(velocity) AS mean_velocity
FROM (SELECT *, CAST(timezone('UTC', snapshot_time) AS DATE) AS snapshot_date FROM states)
GROUP BY CUBE (snapshot_date, origin_country)
HAVING count(*) > 0
