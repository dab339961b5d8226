SELECT date, ticker, sector, daily_return, volatility_20, rsi, anomaly_flag, z_score
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM gold) g
WHERE rn <= 8
