SELECT * FROM gold WHERE sector = 'Banking'
