WITH newest AS (
    SELECT * FROM download
    WHERE icao24 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY record_no) = 1
),
compared AS (
    SELECT
        icao24,
        CASE WHEN o.icao24 IS NULL THEN 'added'
            WHEN n.icao24 IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        concat_ws(
            ',',
            if(o.registration IS DISTINCT FROM n.registration, 'registration', NULL),
            if(o.manufacturername IS DISTINCT FROM n.manufacturername, 'manufacturername', NULL),
            if(o.model IS DISTINCT FROM n.model, 'model', NULL),
            if(o.typecode IS DISTINCT FROM n.typecode, 'typecode', NULL),
            if(o.owner IS DISTINCT FROM n.owner, 'owner', NULL),
            if(o.built IS DISTINCT FROM n.built, 'built', NULL),
            if(o.engines IS DISTINCT FROM n.engines, 'engines', NULL)
        ) AS differing
    FROM entries o
    FULL JOIN newest n USING (icao24)
)
SELECT icao24, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change_kind <> 'changed' OR differing <> ''
