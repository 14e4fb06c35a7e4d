WITH keys AS (
    SELECT 'before' AS stage, icao24, count(*) AS n FROM aircraft_registry GROUP BY ALL
    UNION ALL
    SELECT 'after', icao24, count(*) FROM entries GROUP BY ALL
)
SELECT
    stage,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(n) FILTER (icao24 IS NULL), 0) AS BIGINT) AS null_keys,
    CAST(coalesce(sum(n) FILTER (icao24 SIMILAR TO '[\s\v\x85\pZ]*'), 0) AS BIGINT) AS blank_keys,
    count(*) FILTER (n > 1) AS repeated_keys,
    CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows
FROM (VALUES ('before'), ('after')) stages (stage)
LEFT JOIN keys USING (stage)
GROUP BY stage
