-- The state history with the stored registry, in the standard layout.
SELECT
    nullif(s.icao24, 'nan') AS icao24,
    nullif(callsign, 'nan') AS callsign,
    nullif(origin_country, 'nan') AS origin_country,
    snapshot_time, snapshot_hour, latitude, longitude, baro_altitude, geo_altitude,
    velocity, true_track, vertical_rate, on_ground,
    nullif(squawk, 'nan') AS squawk,
    manufacturername, model, typecode, built, owner, engines
FROM states s
LEFT JOIN aircraft a ON a.icao24 = nullif(s.icao24, 'nan')
