SELECT ticker, sector, ROUND(rsi, 2) + 0.0 AS rsi, ROUND(daily_return * 100, 2) + 0.0 AS daily_return_pct
FROM gold WHERE date = (SELECT MAX(date) FROM gold) AND ROUND(rsi, 2) > 70
ORDER BY rsi DESC, ticker ASC LIMIT 15
