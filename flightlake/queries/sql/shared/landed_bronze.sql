-- The landed responses as Bronze has them.
SELECT
    texts[1] AS icao24, texts[2] AS callsign, texts[3] AS origin_country,
    try_cast(trunc(numbers[4]) AS BIGINT) AS time_position,
    try_cast(trunc(numbers[5]) AS BIGINT) AS last_contact,
    numbers[6] AS longitude, numbers[7] AS latitude, numbers[8] AS baro_altitude,
    flags[9] AS on_ground, numbers[10] AS velocity, numbers[11] AS true_track,
    numbers[12] AS vertical_rate, sensors, numbers[14] AS geo_altitude, texts[15] AS squawk,
    flags[16] AS spi, try_cast(trunc(numbers[17]) AS INTEGER) AS position_source,
    server_timestamp, fetched_at AS extraction_timestamp
FROM landed_vectors
