SELECT ticker, ROUND(AVG(volatility_20) * 100, 2) + 0.0 AS avg_volatility_pct,
       ROUND(AVG(daily_return) * 100, 2) + 0.0 AS avg_return_pct, COUNT(*) AS observations
FROM gold GROUP BY ticker
ORDER BY avg_volatility_pct DESC NULLS LAST, ticker ASC LIMIT 15
