SELECT
    manufacturername,
    model,
    count(*) AS n_rows,
    count(DISTINCT icao24) AS n_aircraft,
    count(*) / sum(count(*)) OVER (PARTITION BY manufacturername) AS maker_share,
    median(velocity) AS median_velocity,
    median(baro_altitude) AS median_baro_altitude
FROM gold
WHERE NOT on_ground AND manufacturername IS NOT NULL AND model IS NOT NULL
GROUP BY manufacturername, model
