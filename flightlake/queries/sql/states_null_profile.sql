WITH counts AS (
    SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM states
)
SELECT column_name, n_null, ((2000 * n_null + n_rows) // nullif(2 * n_rows, 0)) / 1000 AS null_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)
