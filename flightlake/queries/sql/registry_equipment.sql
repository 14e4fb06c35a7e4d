SELECT
    icao24,
    try_cast(modes AS BOOLEAN) AS modes,
    try_cast(adsb AS BOOLEAN) AS adsb,
    try_cast(acars AS BOOLEAN) AS acars,
    if(isfinite(try_cast(engines AS DOUBLE)), try_cast(engines AS DOUBLE), NULL) AS engine_count,
    try_cast(if(reg_until SIMILAR TO '\d{4}-\d\d-\d\d' AND reg_until > '0001',
        reg_until, NULL) AS DATE)
        AS reg_until
FROM entries
