SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, model) AS INTEGER) AS rank_no,
    model,
    count(*) AS n_rows
FROM gold
WHERE model IS NOT NULL
GROUP BY model
QUALIFY rank_no <= 10
