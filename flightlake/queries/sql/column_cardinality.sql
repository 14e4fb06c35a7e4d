WITH registry_counts AS (
    SELECT count(DISTINCT COLUMNS(* EXCLUDE (serial_number, reg_until, seat_layout, notes)))
    FROM entries
),
state_counts AS (
    SELECT count(DISTINCT COLUMNS(['position_source', 'sensors'])) FROM state_vectors
)
SELECT 'aircraft_registry' AS table_name, *, n_distinct <= 1 AS is_constant
FROM (UNPIVOT registry_counts ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
UNION ALL
SELECT 'state_vectors', *, n_distinct <= 1
FROM (UNPIVOT state_counts ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
