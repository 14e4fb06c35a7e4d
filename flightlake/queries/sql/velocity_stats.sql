SELECT
    avg(velocity) AS mean_velocity, min(velocity) AS min_velocity, max(velocity) AS max_velocity,
    count(*) - count(velocity) AS n_missing,
    n_missing / nullif(count(*), 0) AS missing_share
FROM states
