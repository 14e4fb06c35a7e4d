WITH charted AS (
    SELECT baro_altitude AS v FROM states WHERE baro_altitude >= 0
),
ranged AS (
    SELECT
        v,
        if(min(v) OVER () = max(v) OVER (), 0.5, 0) AS margin,
        min(v) OVER () - margin AS lo,
        max(v) OVER () + margin AS hi
    FROM charted
),
bins AS (
    SELECT CAST(unnest(range(1, 41)) AS INTEGER) AS bin_no, lo, hi
    FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT
    bin_no,
    b.lo + (bin_no - 1) * (b.hi - b.lo) / 40 AS bin_low,
    b.lo + bin_no * (b.hi - b.lo) / 40 AS bin_high,
    count(v) AS n_rows
FROM bins b
LEFT JOIN ranged r ON bin_no = least(floor(1 + (40 * (v - r.lo)) / (r.hi - r.lo)), 40)
GROUP BY ALL
