-- Each landed response, with its time and its list of vectors if it is readable.
WITH documents AS (
    SELECT *, CAST(if(json_valid(payload), payload, NULL) AS JSON) AS body FROM snapshot_responses
),
checked AS (
    SELECT
        *,
        coalesce(
            json_type(body) = 'OBJECT'
            AND coalesce(json_type(body, '$.time'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(body, '$.states'), 'NULL') IN ('NULL', 'ARRAY')
            AND len([kind FOR kind IN json_type(body, '$.states[*]') IF kind <> 'ARRAY']) = 0,
            false
        ) AS readable,
        try_cast(json_extract_string(body, '$.time') AS BIGINT) AS epoch_seconds
    FROM documents
)
SELECT
    response_id, fetched_at, payload, readable,
    to_timestamp(
        if(readable AND epoch_seconds BETWEEN -9223372036 AND 9223372036, epoch_seconds, NULL)
    ) AS server_timestamp,
    if(readable, json_extract(body, '$.states[*]'), []) AS vectors
FROM checked
