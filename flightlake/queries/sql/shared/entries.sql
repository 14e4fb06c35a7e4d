-- The first row of each address in the stored registry.
SELECT * EXCLUDE (row_no)
FROM aircraft_registry
WHERE icao24 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY row_no) = 1
