SELECT * FROM published WHERE date NOT BETWEEN DATE '2024-04-30' AND DATE '2024-05-04'
UNION ALL
SELECT * FROM computed WHERE date BETWEEN DATE '2024-04-30' AND DATE '2024-05-04'
