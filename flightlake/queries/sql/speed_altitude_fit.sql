SELECT
    typecode,
    count(*) AS n_rows,
    if(count(DISTINCT baro_altitude) > 1, regr_slope(velocity, baro_altitude), NULL) AS slope,
    if(count(DISTINCT baro_altitude) > 1, regr_intercept(velocity, baro_altitude), NULL)
        AS intercept,
    if(
        count(DISTINCT baro_altitude) > 1 AND count(DISTINCT velocity) > 1,
        corr(velocity, baro_altitude) ** 2,
        NULL
    ) AS r_squared
FROM gold
WHERE velocity > 0 AND baro_altitude >= 0 AND typecode IS NOT NULL
GROUP BY typecode
