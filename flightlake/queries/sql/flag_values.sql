SELECT 'spi' AS column_name, coalesce(CAST(spi AS VARCHAR), 'null') AS flag_value FROM state_vectors
UNION
SELECT 'on_ground', coalesce(CAST(on_ground AS VARCHAR), 'null') FROM state_vectors
