SELECT * FROM gold WHERE date = (SELECT MAX(date) FROM gold)
