-- Silver variant that drops NULLs but keeps NaN; a NaN volume becomes NULL.
SELECT c.ticker, c.date, c.open, c.high, c.low, c.close, c.adj_close,
       CASE WHEN isnan(c.volume) THEN NULL ELSE TRY_CAST(c.volume AS BIGINT) END AS volume, m.sector
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY ticker, date
           ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC,
                    adj_close DESC, volume DESC) AS rn
  FROM (
    SELECT ticker, CAST(timezone('UTC', bar_time) AS DATE) AS date,
           open, high, low, close, adj_close, volume, ingested_at
    FROM bars_daily
    WHERE bar_time IS NOT NULL AND ticker IS NOT NULL AND open IS NOT NULL
      AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND adj_close IS NOT NULL AND volume IS NOT NULL
  ) landed
) c
LEFT JOIN sector_map m ON m.ticker = c.ticker
WHERE c.rn = 1
