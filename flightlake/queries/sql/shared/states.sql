-- The state history as Silver has it.
SELECT *, strftime(timezone('UTC', snapshot_time), '%Y-%m-%d-%H') AS snapshot_hour
FROM (
    SELECT
        * REPLACE (
            to_timestamp(if(time_position BETWEEN -9223372036 AND 9223372036, time_position, NULL))
                AS time_position,
            to_timestamp(if(last_contact BETWEEN -9223372036 AND 9223372036, last_contact, NULL))
                AS last_contact,
            if(isfinite(longitude), longitude, NULL) AS longitude,
            if(isfinite(latitude), latitude, NULL) AS latitude,
            if(isfinite(baro_altitude), baro_altitude, NULL) AS baro_altitude,
            if(isfinite(velocity), velocity, NULL) AS velocity,
            if(isfinite(true_track), true_track, NULL) AS true_track,
            if(isfinite(vertical_rate), vertical_rate, NULL) AS vertical_rate,
            if(isfinite(geo_altitude), geo_altitude, NULL) AS geo_altitude
        ),
        date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS snapshot_time
    FROM state_vectors
)
