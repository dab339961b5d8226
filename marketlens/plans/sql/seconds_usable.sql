-- Usable one-second bars, earliest delivery per (ticker, bar_time).
SELECT bar_time, open, high, low, close, adj_close, volume, ticker, ingested_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, bar_time
                               ORDER BY ingested_at, open, high, low, close, adj_close, volume) AS rn
  FROM bars_1s
  WHERE open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND adj_close IS NOT NULL AND NOT isnan(adj_close)
    AND volume IS NOT NULL AND NOT isnan(volume)
) s WHERE rn = 1
