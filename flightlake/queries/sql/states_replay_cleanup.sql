SELECT
    * EXCLUDE (server_timestamp, extraction_timestamp) REPLACE (
        if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(baro_altitude), baro_altitude, NULL) AS baro_altitude,
        if(isfinite(velocity), velocity, NULL) AS velocity,
        if(isfinite(true_track), true_track, NULL) AS true_track,
        if(isfinite(vertical_rate), vertical_rate, NULL) AS vertical_rate,
        if(isfinite(geo_altitude), geo_altitude, NULL) AS geo_altitude
    ),
    date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS snapshot_time,
    min(extraction_timestamp) AS extraction_timestamp,
    count(*) AS n_copies
FROM state_vectors
GROUP BY ALL
