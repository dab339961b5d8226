SELECT COUNT(*) AS rows, COUNT(ticker) AS non_null_ticker_rows,
       ROUND(AVG(daily_return) * 100, 2) + 0.0 AS avg_daily_return_pct,
       ROUND(STDDEV_SAMP(daily_return) * 100, 2) + 0.0 AS daily_return_std_pct,
       ROUND(AVG(volatility_20) * 100, 2) + 0.0 AS avg_volatility_pct
FROM gold
