SELECT sector, AVG(volatility_20) AS avg_volatility FROM gold GROUP BY sector
ORDER BY avg_volatility DESC NULLS LAST, sector ASC NULLS FIRST
