WITH airborne AS (
    SELECT * FROM states WHERE icao24 IS NOT NULL AND NOT on_ground
),
gaps AS (
    SELECT
        *,
        epoch(snapshot_time)
            - epoch(lag(snapshot_time) OVER (PARTITION BY icao24 ORDER BY snapshot_time)) AS gap
    FROM airborne
),
numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY icao24 ORDER BY snapshot_time) AS leg
    FROM gaps
),
callsigns AS (
    SELECT icao24, leg, callsign AS usual
    FROM numbered
    WHERE callsign <> ''
    GROUP BY icao24, leg, callsign
    QUALIFY row_number() OVER (
        PARTITION BY icao24, leg ORDER BY count(DISTINCT snapshot_time) DESC, callsign
    ) = 1
)
SELECT
    icao24,
    CAST(leg AS INTEGER) AS leg_no,
    min(snapshot_time) AS start_time,
    max(snapshot_time) AS end_time,
    count(DISTINCT snapshot_time) AS n_snapshots,
    usual AS callsign,
    max(baro_altitude) AS max_baro_altitude,
    max(velocity) AS max_velocity
FROM numbered
LEFT JOIN callsigns USING (icao24, leg)
GROUP BY icao24, leg, usual
