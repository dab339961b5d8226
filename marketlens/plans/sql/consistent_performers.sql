SELECT * FROM (
  SELECT ticker, sector, ROUND(AVG(volatility_20) * 100, 2) + 0.0 AS volatility_pct,
         ROUND(AVG(daily_return) * 100, 2) + 0.0 AS daily_return_pct
  FROM gold WHERE date = (SELECT MAX(date) FROM gold)
  GROUP BY ticker, sector
) s WHERE volatility_pct < 2.5 AND daily_return_pct > 0
ORDER BY daily_return_pct DESC, volatility_pct ASC, ticker ASC LIMIT 15
