SELECT ticker, AVG(daily_return) AS avg_daily_return, COUNT(*) AS records
FROM gold WHERE daily_return IS NOT NULL
GROUP BY ticker ORDER BY avg_daily_return DESC, ticker ASC LIMIT 20
