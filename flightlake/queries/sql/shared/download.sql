-- The newest download as Bronze has it.
SELECT
    record_no,
    fields[1] AS icao24, fields[2] AS registration, fields[3] AS manufacturername,
    fields[4] AS model, fields[5] AS typecode, fields[6] AS serial_number, fields[7] AS operator,
    fields[8] AS owner, fields[9] AS built, fields[10] AS reg_until, fields[11] AS engines,
    fields[12] AS seat_layout, fields[13] AS modes, fields[14] AS adsb, fields[15] AS acars,
    fields[16] AS notes
FROM csv_records
WHERE lower(fields[1]) IS DISTINCT FROM 'icao24'
