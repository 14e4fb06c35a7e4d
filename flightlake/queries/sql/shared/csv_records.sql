-- The well-formed, non-empty records of the download, each as a list of its fields.
SELECT
    record_no,
    [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
FROM registry_csv
WHERE record_text <> '' AND regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)*')
