WITH flagged AS (
  SELECT ticker, CAST(timezone('UTC', bar_time) AS DATE) AS date,
         (bar_time IS NOT NULL AND ticker IS NOT NULL
          AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
          AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
          AND adj_close IS NOT NULL AND NOT isnan(adj_close)
          AND volume IS NOT NULL AND NOT isnan(volume)) AS complete
  FROM bars_daily
), kept AS (
  SELECT ticker, COUNT(DISTINCT date) AS kept_rows FROM flagged WHERE complete GROUP BY ticker
), landed AS (
  SELECT ticker, COUNT(*) AS landed_rows, COUNT(*) FILTER (WHERE NOT complete) AS incomplete_rows
  FROM flagged GROUP BY ticker
)
SELECT l.ticker, l.landed_rows, l.incomplete_rows,
       l.landed_rows - l.incomplete_rows - COALESCE(k.kept_rows, 0) AS superseded_rows,
       COALESCE(k.kept_rows, 0) AS kept_rows
FROM landed l LEFT JOIN kept k ON k.ticker IS NOT DISTINCT FROM l.ticker
