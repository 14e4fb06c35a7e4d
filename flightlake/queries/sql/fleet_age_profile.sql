SELECT
    CAST(year(built) // 10 * 10 AS INTEGER) AS built_decade,
    count(DISTINCT a.icao24) AS n_registered,
    count(DISTINCT s.icao24) AS n_seen,
    count(s.icao24) AS n_rows,
    avg(CAST(timezone('UTC', snapshot_time) AS DATE) - built) / 365.25 AS mean_age_years
FROM aircraft a
LEFT JOIN states s ON a.icao24 = nullif(s.icao24, 'nan')
GROUP BY ALL
