-- Exact distinct tickers and rows per UTC date, the bound the approximate count is checked against.
SELECT CAST(timezone('UTC', bar_time) AS DATE) AS date, COUNT(DISTINCT ticker) AS approx_tickers,
       COUNT(*) AS rows
FROM bars_1s GROUP BY 1
