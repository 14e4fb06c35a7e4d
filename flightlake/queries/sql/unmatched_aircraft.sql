SELECT icao24 FROM state_vectors WHERE icao24 <> 'nan'
EXCEPT
SELECT icao24 FROM aircraft_registry
