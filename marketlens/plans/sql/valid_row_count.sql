SELECT COUNT(*) AS records FROM gold WHERE sector IS NOT NULL AND daily_return IS NOT NULL
