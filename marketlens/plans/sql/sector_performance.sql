SELECT sector, ROUND(AVG(daily_return) * 100, 2) + 0.0 AS avg_return_pct,
       ROUND(AVG(volatility_20) * 100, 2) + 0.0 AS avg_volatility_pct,
       ROUND(AVG(price_change) * 100, 2) + 0.0 AS avg_price_change_pct, COUNT(*) AS records
FROM gold GROUP BY sector
ORDER BY avg_return_pct DESC NULLS LAST, sector ASC NULLS FIRST LIMIT 100
