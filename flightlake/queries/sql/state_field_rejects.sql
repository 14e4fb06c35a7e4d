WITH names AS (
    SELECT [
        'icao24', 'callsign', 'origin_country', 'time_position', 'last_contact', 'longitude',
        'latitude', 'baro_altitude', 'on_ground', 'velocity', 'true_track', 'vertical_rate',
        'sensors', 'geo_altitude', 'squawk', 'spi', 'position_source'
    ] AS in_order
),
fields AS (
    SELECT unnest(range(1, 18)) AS i, unnest(in_order) AS field_name FROM names
),
outcomes AS (
    SELECT
        i,
        CASE
            WHEN i > len(kinds) THEN 'absent'
            WHEN kinds[i] = 'NULL' THEN 'null'
            WHEN CASE
                WHEN i IN (1, 2, 3, 15) THEN texts[i] IS NULL
                WHEN i IN (4, 5) THEN try_cast(trunc(numbers[i]) AS BIGINT) IS NULL
                WHEN i IN (9, 16) THEN flags[i] IS NULL
                WHEN i = 13 THEN sensors IS NULL
                WHEN i = 17 THEN try_cast(trunc(numbers[i]) AS INTEGER) IS NULL
                ELSE numbers[i] IS NULL
            END THEN 'rejected'
            ELSE 'valid'
        END AS outcome
    FROM (SELECT *, unnest(range(1, 18)) AS i FROM landed_vectors)
)
SELECT
    CAST(i - 1 AS INTEGER) AS field_position,
    field_name,
    count(*) FILTER (outcome = 'absent') AS n_absent,
    count(*) FILTER (outcome = 'null') AS n_null,
    count(*) FILTER (outcome = 'rejected') AS n_rejected,
    count(*) FILTER (outcome = 'valid') AS n_valid
FROM fields
LEFT JOIN outcomes USING (i)
GROUP BY ALL
