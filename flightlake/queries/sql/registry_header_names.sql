WITH names AS (
    SELECT DISTINCT unnest(fields) AS raw_name FROM csv_records WHERE lower(fields[1]) = 'icao24'
),
trimmed AS (
    SELECT raw_name, regexp_replace(lower(raw_name), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
    FROM names
    WHERE raw_name IS NOT NULL
)
SELECT
    raw_name,
    translate(lower(raw_name), ' .', '__') AS dots_name,
    regexp_replace(replace(bare, ' ', '_'), '[^a-z0-9_]', '', 'g') AS strict_name,
    regexp_replace(regexp_replace(bare, '[\s\pZ]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS snake_name
FROM trimmed
