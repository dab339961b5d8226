-- Deepest fall of close from its running peak per ticker, with peak and trough dates.
WITH p AS (
  SELECT ticker, date, close,
         MAX(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
  FROM gold
), d AS (
  SELECT ticker, date, close / NULLIF(peak, 0) - 1.0 AS drawdown,
         MAX(CASE WHEN close = peak THEN date END)
           OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak_date
  FROM p
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY drawdown ASC NULLS LAST, date) AS rn FROM d
)
SELECT ticker, drawdown AS max_drawdown,
       CASE WHEN drawdown IS NULL THEN NULL ELSE peak_date END AS peak_date,
       CASE WHEN drawdown IS NULL THEN NULL ELSE date END AS trough_date
FROM ranked WHERE rn = 1
