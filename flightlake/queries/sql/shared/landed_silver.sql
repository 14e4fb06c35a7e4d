-- The landed responses as Silver has them.
SELECT
    * REPLACE (
        to_timestamp(if(time_position BETWEEN -9223372036 AND 9223372036, time_position, NULL))
            AS time_position,
        to_timestamp(if(last_contact BETWEEN -9223372036 AND 9223372036, last_contact, NULL))
            AS last_contact
    ),
    date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS snapshot_time,
    strftime(timezone('UTC', snapshot_time), '%Y-%m-%d-%H') AS snapshot_hour
FROM landed_bronze
