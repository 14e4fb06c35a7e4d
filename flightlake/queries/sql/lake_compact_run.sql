SELECT
    nullif(s.icao24, 'nan') AS icao24,
    nullif(callsign, 'nan') AS callsign,
    nullif(origin_country, 'nan') AS origin_country,
    latitude, longitude, velocity, baro_altitude, geo_altitude, on_ground, snapshot_time,
    manufacturername, model, typecode, built, owner, engines
FROM (SELECT * FROM states UNION ALL SELECT * FROM landed_silver) s
LEFT JOIN new_aircraft a ON a.icao24 = nullif(s.icao24, 'nan')
