SELECT
    'silver_states' AS table_name, count(*) AS n_rows, count(DISTINCT icao24) AS n_aircraft,
    21 AS n_columns
FROM states
UNION ALL
SELECT 'silver_aircraft', count(*), count(DISTINCT icao24), 8 FROM aircraft
