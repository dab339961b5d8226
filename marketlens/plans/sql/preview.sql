SELECT date, ticker, sector, daily_return, volatility_20, rsi, anomaly_flag, z_score
FROM gold ORDER BY ticker, date LIMIT 5000
