SELECT
    (SELECT count(*) FROM download) AS registry_rows,
    (SELECT count(*) FROM download WHERE icao24 IS NULL) AS null_keys,
    (SELECT count(*) - count(DISTINCT [icao24]) FROM download) AS surplus_rows,
    (SELECT count(*) FROM new_aircraft) AS silver_aircraft,
    count(*) AS state_rows,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_position,
    avg(velocity) AS mean_velocity,
    coalesce(
        (
            SELECT origin_country FROM landed_silver WHERE origin_country IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ),
        'No disponible'
    ) AS top_country,
    count(DISTINCT nullif(s.icao24, 'nan')) AS aircraft_seen,
    count(DISTINCT nullif(s.icao24, 'nan')) FILTER (a.icao24 IS NULL) AS aircraft_unmatched,
    count(coalesce(manufacturername, model, typecode, CAST(built AS VARCHAR), owner, engines))
        AS enriched_rows,
    count(*) AS csv_rows,
    count(*) AS parquet_rows
FROM landed_silver s
LEFT JOIN new_aircraft a ON a.icao24 = nullif(s.icao24, 'nan')
