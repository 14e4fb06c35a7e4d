WITH fates AS (
    SELECT icao24, snapshot_hour, 'stored' AS fate FROM states
    UNION ALL
    SELECT
        icao24, snapshot_hour,
        if(
            EXISTS (
                SELECT 1 FROM states s
                WHERE s.icao24 IS NOT DISTINCT FROM l.icao24 AND s.snapshot_time = l.snapshot_time
            ),
            'skipped', 'added'
        )
    FROM landed_silver l
),
described AS (
    SELECT icao24, edition
    FROM (SELECT *, 'old' AS edition FROM aircraft UNION ALL SELECT *, 'new' FROM new_aircraft)
    WHERE icao24 <> 'nan'
      AND coalesce(manufacturername, model, typecode, CAST(built AS VARCHAR), owner, engines)
          IS NOT NULL
)
SELECT
    snapshot_hour,
    count(*) FILTER (fate = 'stored') AS rows_before,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate = 'skipped') AS rows_skipped,
    count(*) FILTER (fate <> 'skipped') AS gold_rows,
    count(earlier.icao24) FILTER (fate = 'stored') AS enriched_before,
    count(later.icao24) FILTER (fate <> 'skipped') AS enriched_after
FROM fates f
LEFT JOIN described earlier ON earlier.icao24 = f.icao24 AND earlier.edition = 'old'
LEFT JOIN described later ON later.icao24 = f.icao24 AND later.edition = 'new'
GROUP BY snapshot_hour
