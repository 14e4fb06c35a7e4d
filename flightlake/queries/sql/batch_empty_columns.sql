WITH counts AS (
    SELECT
        extraction_timestamp,
        count(*) AS n_rows,
        concat_ws(
            ',',
            if(count(icao24) = 0, 'icao24', NULL),
            if(count(callsign) = 0, 'callsign', NULL),
            if(count(origin_country) = 0, 'origin_country', NULL),
            if(count(time_position) = 0, 'time_position', NULL),
            if(count(last_contact) = 0, 'last_contact', NULL),
            if(count(*) FILTER (isfinite(longitude)) = 0, 'longitude', NULL),
            if(count(*) FILTER (isfinite(latitude)) = 0, 'latitude', NULL),
            if(count(*) FILTER (isfinite(baro_altitude)) = 0, 'baro_altitude', NULL),
            if(count(on_ground) = 0, 'on_ground', NULL),
            if(count(*) FILTER (isfinite(velocity)) = 0, 'velocity', NULL),
            if(count(*) FILTER (isfinite(true_track)) = 0, 'true_track', NULL),
            if(count(*) FILTER (isfinite(vertical_rate)) = 0, 'vertical_rate', NULL),
            if(count(sensors) = 0, 'sensors', NULL),
            if(count(*) FILTER (isfinite(geo_altitude)) = 0, 'geo_altitude', NULL),
            if(count(squawk) = 0, 'squawk', NULL),
            if(count(spi) = 0, 'spi', NULL),
            if(count(position_source) = 0, 'position_source', NULL),
            if(count(server_timestamp) = 0, 'server_timestamp', NULL)
        ) AS empty_columns
    FROM state_vectors
    GROUP BY extraction_timestamp
)
SELECT
    extraction_timestamp, n_rows,
    CAST(len(regexp_extract_all(empty_columns, '\w+')) AS INTEGER) AS n_empty,
    empty_columns
FROM counts
