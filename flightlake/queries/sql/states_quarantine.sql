SELECT if(failed_checks IS NULL, 'accepted', 'quarantine') AS stored_in, *
FROM (
    SELECT
        nullif(concat_ws(
            ',',
            if(icao24 SIMILAR TO '[0-9a-f]{6}', NULL, 'address'),
            if(abs(latitude) <= 90 AND abs(longitude) <= 180
               OR latitude IS NULL AND longitude IS NULL, NULL, 'position'),
            if(velocity < 0, 'speed', NULL),
            if(true_track NOT BETWEEN 0 AND 360, 'heading', NULL),
            if(squawk NOT SIMILAR TO '[0-7]{4}', 'squawk', NULL)
        ), '') AS failed_checks,
        *
    FROM states
)
