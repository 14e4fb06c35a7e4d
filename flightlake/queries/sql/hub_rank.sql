WITH RECURSIVE routes AS (
    SELECT [from_lat, from_lon] AS src, [to_lat, to_lon] AS dst, count(*) AS n
    FROM trips
    GROUP BY ALL
),
cells AS (
    SELECT cell, sum(arriving) AS trips_in, sum(leaving) AS trips_out, count(*) OVER () AS n_cells
    FROM (
        SELECT dst AS cell, n AS arriving, 0 AS leaving FROM routes
        UNION ALL
        SELECT src, 0, n FROM routes
    )
    GROUP BY cell
),
scores AS (
    SELECT 0 AS step, cell, trips_out, 1 / n_cells AS score FROM cells
    UNION ALL
    (
        WITH received AS (
            SELECT dst AS cell, sum(score * n / trips_out) AS amount
            FROM scores JOIN routes ON src = cell
            GROUP BY dst
        )
        SELECT
            step + 1, cell, trips_out,
            0.15 / count(*) OVER ()
                + 0.85 * (coalesce(amount, 0) + avg(if(trips_out = 0, score, 0)) OVER ())
        FROM scores
        LEFT JOIN received USING (cell)
        WHERE step < 20
    )
)
SELECT
    cell[1] AS cell_lat,
    cell[2] AS cell_lon,
    CAST(trips_in AS BIGINT) AS trips_in,
    CAST(cells.trips_out AS BIGINT) AS trips_out,
    score
FROM scores
JOIN cells USING (cell)
WHERE step = 20
