SELECT date, ticker, sector, ROUND(daily_return * 100, 2) + 0.0 AS daily_return_pct,
       ROUND(z_score, 2) + 0.0 AS z_score, anomaly_flag
FROM gold WHERE anomaly_flag <> 'NORMAL'
ORDER BY ROUND(z_score, 2) DESC, ticker ASC, date ASC LIMIT 75
