SELECT * REPLACE (
    strftime(timezone('UTC', snapshot_time), '%Y-%m-%d %H:%M:%S') AS snapshot_time,
    CAST(built AS VARCHAR) AS built,
    nullif(icao24, '') AS icao24, nullif(callsign, '') AS callsign,
    nullif(origin_country, '') AS origin_country, nullif(squawk, '') AS squawk,
    nullif(manufacturername, '') AS manufacturername, nullif(model, '') AS model,
    nullif(typecode, '') AS typecode, nullif(owner, '') AS owner, nullif(engines, '') AS engines
)
FROM gold
