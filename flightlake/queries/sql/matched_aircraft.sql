SELECT icao24 FROM state_vectors WHERE icao24 <> 'nan'
INTERSECT
SELECT icao24 FROM aircraft_registry
