SELECT ticker, COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date,
       ROUND(AVG(daily_return) * 100, 2) + 0.0 AS avg_daily_return_pct,
       ROUND(STDDEV_SAMP(daily_return) * 100, 2) + 0.0 AS daily_return_std_pct,
       ROUND(AVG(volatility_20) * 100, 2) + 0.0 AS avg_volatility_pct
FROM gold GROUP BY ticker
