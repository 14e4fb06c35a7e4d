WITH favourites AS (
    SELECT owner, model AS top_model
    FROM aircraft
    WHERE model IS NOT NULL
    GROUP BY owner, model
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY count(*) DESC, model) = 1
)
SELECT
    owner,
    count(DISTINCT a.icao24) AS n_registered,
    count(DISTINCT s.icao24) AS n_seen,
    count(DISTINCT (s.icao24, snapshot_hour)) FILTER (NOT on_ground) AS airborne_hours,
    top_model
FROM aircraft a
LEFT JOIN favourites USING (owner)
LEFT JOIN states s ON a.icao24 = nullif(s.icao24, 'nan')
WHERE owner IS NOT NULL
GROUP BY ALL
