SELECT
    count(*) AS n_rows,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded,
    count(*) FILTER (on_ground IS NULL) AS status_unknown,
    100 * airborne / nullif(n_rows, 0) AS airborne_pct,
    100 * grounded / nullif(n_rows, 0) AS grounded_pct
FROM state_vectors
