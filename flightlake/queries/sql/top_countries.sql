SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, origin_country) AS INTEGER) AS rank_no,
    origin_country,
    count(*) AS n_rows
FROM state_vectors
WHERE origin_country IS NOT NULL
GROUP BY origin_country
QUALIFY rank_no <= 10
