-- The registry updates that have an address, typed as in Silver.
SELECT
    icao24, registration, manufacturername, model, typecode, owner,
    try_cast(if(built SIMILAR TO '\d{4}-\d\d-\d\d' AND built > '0001', built, NULL) AS DATE)
        AS built,
    engines, update_id, changed_at
FROM registry_updates
WHERE icao24 IS NOT NULL
