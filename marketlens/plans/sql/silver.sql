-- Silver: complete landed daily bars, latest delivery per (ticker, UTC date), sector attached.
SELECT c.ticker, c.date, c.open, c.high, c.low, c.close, c.adj_close,
       CAST(c.volume AS BIGINT) AS volume, m.sector
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY ticker, date
           ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC,
                    adj_close DESC, volume DESC) AS rn
  FROM (
    SELECT ticker, CAST(timezone('UTC', bar_time) AS DATE) AS date,
           open, high, low, close, adj_close, volume, ingested_at
    FROM landed
    WHERE bar_time IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open)
      AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low)
      AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close)
      AND volume IS NOT NULL AND NOT isnan(volume)
  ) landed
) c
LEFT JOIN sector_map m ON m.ticker = c.ticker
WHERE c.rn = 1
