SELECT * FROM states WHERE snapshot_hour BETWEEN '2024-02-29-18' AND '2024-03-01-05'
