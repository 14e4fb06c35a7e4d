SELECT *, count(*) OVER (PARTITION BY icao24) AS key_count
FROM aircraft_registry
QUALIFY key_count > 1
ORDER BY icao24 NULLS LAST, row_no
