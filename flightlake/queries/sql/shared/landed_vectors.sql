-- Each landed vector, with the JSON kind of its values and what each gives as each type.
WITH listed AS (
    SELECT unnest(vectors) AS vector, server_timestamp, fetched_at FROM payloads
),
opened AS (
    SELECT
        *,
        json_type(vector, '$[*]') AS kinds,
        json_extract_string(vector, '$[*]') AS raw,
        try_cast(json_extract(vector, '$[12]') AS INTEGER[]) AS integers
    FROM listed
)
SELECT
    server_timestamp, fetched_at, kinds,
    [
        if(kinds[i] IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), raw[i], NULL)
        FOR i IN range(1, 18)
    ] AS texts,
    [if(isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) FOR x IN raw] AS numbers,
    [CASE x WHEN 'true' THEN true WHEN 'false' THEN false END FOR x IN raw] AS flags,
    if(
        kinds[13] = 'ARRAY'
        AND len([kind FOR kind IN json_type(vector, '$[12][*]') IF kind NOT LIKE '%BIGINT']) = 0
        AND list_count(integers) = len(integers),
        integers,
        NULL
    ) AS sensors
FROM opened
