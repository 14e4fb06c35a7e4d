-- The Silver registry after all updates, each entry with the update that made it.
SELECT *
FROM (SELECT * FROM aircraft UNION ALL BY NAME SELECT * FROM typed_updates)
QUALIFY row_number() OVER (
    PARTITION BY icao24 ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
