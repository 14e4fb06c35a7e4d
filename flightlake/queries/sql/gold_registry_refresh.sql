SELECT
    icao24, count(*) AS n_rows,
    g.model AS old_model, u.model AS new_model, g.owner AS old_owner, u.owner AS new_owner
FROM gold g
JOIN updated_aircraft u USING (icao24)
WHERE (g.manufacturername, g.model, g.typecode, g.built, g.owner, g.engines)
    IS DISTINCT FROM (u.manufacturername, u.model, u.typecode, u.built, u.owner, u.engines)
GROUP BY ALL
