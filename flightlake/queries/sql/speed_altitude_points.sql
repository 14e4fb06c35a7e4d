SELECT nullif(icao24, 'nan') AS icao24, snapshot_time, baro_altitude, velocity
FROM states
WHERE velocity > 0 AND baro_altitude >= 0
