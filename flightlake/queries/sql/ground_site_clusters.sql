WITH RECURSIVE grounded AS (
    SELECT
        icao24, latitude, longitude,
        CAST(floor(latitude * 100) AS INTEGER) AS y, CAST(floor(longitude * 100) AS INTEGER) AS x
    FROM states
    WHERE on_ground AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
cells AS (
    SELECT y, x FROM grounded GROUP BY y, x HAVING count(*) >= 2
),
around AS (
    SELECT *, x + unnest([-1, 0, 1]) AS near_x
    FROM (SELECT *, y + unnest([-1, 0, 1]) AS near_y FROM cells)
),
reached AS (
    SELECT y, x, [y, x] AS origin FROM cells
    UNION
    SELECT a.y, a.x, origin FROM reached r JOIN around a ON a.near_y = r.y AND a.near_x = r.x
),
sites AS (
    SELECT y, x, min(origin) AS site FROM reached GROUP BY y, x
)
SELECT
    site[1] AS site_y,
    site[2] AS site_x,
    count(DISTINCT (y, x)) AS n_cells,
    count(*) AS n_rows,
    count(DISTINCT icao24) AS n_aircraft,
    avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude
FROM grounded
JOIN sites USING (y, x)
GROUP BY site
