SELECT nullif(icao24, 'nan') AS icao24, snapshot_time, latitude, longitude
FROM states
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
