-- The Bronze history after the backfill has been upserted into it.
WITH stored AS (
    SELECT *, date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS moment
    FROM state_vectors
),
offered AS (
    SELECT *, date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS moment
    FROM state_backfill
),
unambiguous AS (
    SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY icao24, moment) = 1
)
SELECT s.* EXCLUDE (moment)
FROM stored s
ANTI JOIN unambiguous u ON u.icao24 IS NOT DISTINCT FROM s.icao24 AND u.moment = s.moment
UNION ALL
SELECT u.* EXCLUDE (moment)
FROM stored s
JOIN unambiguous u ON u.icao24 IS NOT DISTINCT FROM s.icao24 AND u.moment = s.moment
UNION ALL
SELECT o.* EXCLUDE (moment)
FROM offered o
ANTI JOIN stored s ON o.icao24 IS NOT DISTINCT FROM s.icao24 AND o.moment = s.moment
