SELECT * FROM computed WHERE date = DATE '2024-05-14'
