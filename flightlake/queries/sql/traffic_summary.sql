SELECT
    count(*) AS n_rows,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded,
    round(avg(velocity), 2) AS mean_velocity,
    round(avg(baro_altitude), 2) AS mean_baro_altitude,
    coalesce(
        (
            SELECT origin_country FROM states WHERE origin_country IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ),
        'No disponible'
    ) AS top_country
FROM states
