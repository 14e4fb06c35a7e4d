WITH first_run AS (
    SELECT icao24, snapshot_time FROM landed_silver
    WHERE extraction_timestamp < TIMESTAMPTZ '2024-03-02 06:00:00+00'
),
kept AS (
    SELECT icao24 FROM first_run
    UNION ALL
    SELECT icao24
    FROM landed_silver l
    ANTI JOIN first_run f
        ON f.icao24 IS NOT DISTINCT FROM l.icao24 AND f.snapshot_time = l.snapshot_time
    WHERE extraction_timestamp >= TIMESTAMPTZ '2024-03-02 06:00:00+00'
)
SELECT
    'bronze_aircraft' AS table_name, count(*) AS n_rows, count(DISTINCT icao24) AS n_aircraft,
    17 AS n_columns
FROM download
UNION ALL SELECT 'silver_aircraft', count(*), count(DISTINCT icao24), 8 FROM new_aircraft
UNION ALL SELECT 'bronze_states', count(*), count(DISTINCT icao24), 23 FROM kept
UNION ALL SELECT 'silver_states', count(*), count(DISTINCT icao24), 22 FROM kept
UNION ALL SELECT 'gold_states', count(*), count(DISTINCT nullif(icao24, 'nan')), 28 FROM kept
