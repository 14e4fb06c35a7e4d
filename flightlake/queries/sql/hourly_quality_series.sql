SELECT
    snapshot_hour,
    count(*) AS n_rows,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_position,
    count(*) FILTER (velocity IS NULL) AS without_velocity,
    count(*) FILTER (coalesce(callsign, '') = '') AS without_callsign,
    count(*) FILTER (e.icao24 IS NULL) AS without_entry,
    count(*) FILTER (server_timestamp IS NULL) AS without_server_time,
    max(epoch_us(extraction_timestamp) - epoch_us(server_timestamp)) / 1e6 AS max_delay_seconds
FROM states s
LEFT JOIN entries e ON e.icao24 = nullif(s.icao24, 'nan')
GROUP BY snapshot_hour
