SELECT
    count(*) AS n_rows,
    count(*) FILTER (length(callsign) > 0) AS n_valid,
    count(*) FILTER (length(callsign) = 0) AS n_empty,
    count(*) FILTER (callsign IS NULL) AS n_null
FROM state_vectors
