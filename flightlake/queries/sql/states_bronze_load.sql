SELECT * FROM landed_bronze
