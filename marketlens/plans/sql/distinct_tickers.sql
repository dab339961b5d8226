SELECT DISTINCT ticker FROM gold WHERE ticker IS NOT NULL AND ticker <> '' ORDER BY ticker
