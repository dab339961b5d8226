SELECT z_score, date, ticker, sector, daily_return, anomaly_flag
FROM gold WHERE z_score IS NOT NULL
ORDER BY z_score DESC, ticker ASC, date ASC LIMIT 20
