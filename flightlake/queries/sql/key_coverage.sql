SELECT
    count(DISTINCT icao24) AS in_states,
    (SELECT count(*) FROM entries) AS in_registry,
    count(DISTINCT icao24) FILTER (icao24 IN (SELECT icao24 FROM entries)) AS in_both,
    count(DISTINCT icao24) FILTER (icao24 NOT IN (SELECT icao24 FROM entries)) AS states_only
FROM state_vectors
WHERE icao24 <> 'nan'
