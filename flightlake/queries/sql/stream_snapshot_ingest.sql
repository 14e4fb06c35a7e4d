SELECT * FROM landed_silver
