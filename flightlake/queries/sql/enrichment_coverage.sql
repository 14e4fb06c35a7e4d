SELECT
    count(*) AS n_rows,
    count(coalesce(manufacturername, model, typecode, CAST(built AS VARCHAR), owner, engines))
        AS enriched,
    n_rows - enriched AS not_enriched,
    100 * enriched / nullif(n_rows, 0) AS enriched_pct
FROM gold
