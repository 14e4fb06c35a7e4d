SELECT * FROM download
