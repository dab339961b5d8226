SELECT sector, AVG(daily_return) AS avg_daily_return, COUNT(*) AS records
FROM gold WHERE sector IS NOT NULL AND daily_return IS NOT NULL
GROUP BY sector ORDER BY avg_daily_return ASC, sector ASC LIMIT 5
