SELECT
    avg(baro_altitude) AS baro_mean, min(baro_altitude) AS baro_min, max(baro_altitude) AS baro_max,
    avg(geo_altitude) AS geo_mean, min(geo_altitude) AS geo_min, max(geo_altitude) AS geo_max,
    count(*) - count(baro_altitude) AS baro_missing,
    baro_missing / nullif(count(*), 0) AS baro_missing_share
FROM states
