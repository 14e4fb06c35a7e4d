SELECT
    s.* REPLACE (
        nullif(s.icao24, 'nan') AS icao24, nullif(callsign, 'nan') AS callsign,
        nullif(origin_country, 'nan') AS origin_country, nullif(squawk, 'nan') AS squawk
    ),
    a.* EXCLUDE (icao24)
FROM landed_silver s
LEFT JOIN new_aircraft a ON a.icao24 = nullif(s.icao24, 'nan')
