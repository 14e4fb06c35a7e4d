-- The stored registry as Silver has it.
SELECT
    icao24, registration, manufacturername, model, typecode, owner,
    try_cast(if(built SIMILAR TO '\d{4}-\d\d-\d\d' AND built > '0001', built, NULL) AS DATE)
        AS built,
    engines
FROM entries
