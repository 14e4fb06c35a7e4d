SELECT
    response_id,
    CASE
        WHEN payload IS NULL THEN 'failed'
        WHEN NOT readable THEN 'corrupt'
        WHEN len(vectors) > 0 THEN 'ok'
        ELSE 'empty'
    END AS status,
    server_timestamp,
    len(vectors) AS n_vectors,
    len([v FOR v IN vectors IF json_array_length(v) < 17]) AS n_short,
    len([v FOR v IN vectors IF json_array_length(v) > 17]) AS n_long,
    payload IS NOT NULL AND response_id > min(response_id) OVER (PARTITION BY payload) AS is_repeat
FROM payloads
