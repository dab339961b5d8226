SELECT ticker, sector, date, close, daily_return, rsi, volatility_20, anomaly_flag
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM gold) g
WHERE rn = 1
