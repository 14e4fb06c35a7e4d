WITH counts AS (
    SELECT snapshot_hour, origin_country, count(DISTINCT icao24) AS n_aircraft
    FROM states
    WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL
    GROUP BY ALL
)
SELECT
    snapshot_hour,
    CAST(row_number() OVER standings AS INTEGER) AS rank_no,
    origin_country,
    n_aircraft,
    n_aircraft / sum(n_aircraft) OVER (PARTITION BY snapshot_hour) AS hour_share
FROM counts
WINDOW standings AS (PARTITION BY snapshot_hour ORDER BY n_aircraft DESC, origin_country)
QUALIFY rank_no <= 10
