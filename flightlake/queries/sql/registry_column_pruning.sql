WITH counts AS (
    UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), count(*)] FROM entries)
    ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT
    column_name,
    n[1] AS n_values,
    CASE
        WHEN column_name = 'icao24' OR n[3] = 0 OR n[2] > 1 THEN 'kept'
        WHEN n[2] = 1 THEN 'constant'
        ELSE 'empty'
    END AS verdict
FROM counts
