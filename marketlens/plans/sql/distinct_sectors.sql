SELECT DISTINCT sector FROM gold WHERE sector IS NOT NULL AND sector <> '' ORDER BY sector
