WITH settled AS (
    SELECT *, (registration, manufacturername, model, typecode, owner, built, engines) AS entry
    FROM (SELECT * FROM aircraft UNION ALL BY NAME SELECT * FROM typed_updates)
    QUALIFY row_number() OVER (PARTITION BY icao24, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM settled
    QUALIFY entry
        IS DISTINCT FROM lag(entry) OVER (PARTITION BY icao24 ORDER BY changed_at NULLS FIRST)
)
SELECT
    icao24,
    CAST(row_number() OVER history AS INTEGER) AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to,
    registration, manufacturername, model, typecode, owner, built, engines
FROM changes
WINDOW history AS (PARTITION BY icao24 ORDER BY changed_at NULLS FIRST)
