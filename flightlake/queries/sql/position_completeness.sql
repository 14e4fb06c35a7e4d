SELECT
    count(*) AS n_rows,
    count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS with_position,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_position,
    count(*) FILTER (latitude IS NULL) AS missing_latitude
FROM states
