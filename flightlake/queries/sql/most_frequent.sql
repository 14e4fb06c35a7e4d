SELECT coalesce(
    (
        SELECT origin_country FROM state_vectors WHERE origin_country IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ),
    'No disponible'
) AS origin_country
