-- Returns of the two tickers with the most gold rows (ties by ticker), on their shared dates.
WITH c AS (
  SELECT ticker, COUNT(*) AS n FROM gold GROUP BY ticker ORDER BY n DESC, ticker LIMIT 2
), p AS (
  SELECT MIN(ticker) AS a, MAX(ticker) AS b FROM c
)
SELECT x.date, x.daily_return AS r1, y.daily_return AS r2
FROM gold x
JOIN p ON x.ticker = p.a
JOIN gold y ON y.date = x.date AND y.ticker = p.b
