WITH RECURSIVE marks AS (
    SELECT DISTINCT
        icao24,
        if(registration SIMILAR TO '[\s\v\x85\pZ]*|UNKNOWN', NULL, registration) AS mark
    FROM aircraft_registry
    WHERE icao24 NOT SIMILAR TO '[\s\v\x85\pZ]*'
),
reached AS (
    SELECT icao24, icao24 AS origin FROM marks
    UNION
    SELECT other.icao24, origin
    FROM reached
    JOIN marks own USING (icao24)
    JOIN marks other ON other.mark = own.mark
)
SELECT icao24, min(origin) AS group_icao24, count(*) AS group_size FROM reached GROUP BY icao24
