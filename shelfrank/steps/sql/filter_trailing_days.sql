SELECT * FROM published WHERE date >= DATE '2024-04-25'
