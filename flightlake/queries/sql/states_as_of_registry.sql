WITH settled AS (
    SELECT * FROM typed_updates
    QUALIFY row_number() OVER (PARTITION BY icao24, changed_at ORDER BY update_id DESC) = 1
)
SELECT
    s.icao24,
    snapshot_time,
    update_id,
    if(update_id IS NULL, a.registration, u.registration) AS registration,
    if(update_id IS NULL, a.model, u.model) AS model,
    if(update_id IS NULL, a.owner, u.owner) AS owner
FROM (SELECT nullif(icao24, 'nan') AS icao24, snapshot_time FROM states) s
ASOF LEFT JOIN settled u ON u.icao24 = s.icao24 AND s.snapshot_time >= u.changed_at
LEFT JOIN aircraft a ON a.icao24 = s.icao24
