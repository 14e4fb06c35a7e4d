SELECT DISTINCT icao24, snapshot_time, latitude, longitude
FROM states
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
