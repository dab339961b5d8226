-- Latest delivery per (ticker, bar_time); NULL tickers left out; values uncleaned.
SELECT bar_time, open, high, low, close, adj_close, volume, ticker, ingested_at
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY ticker, bar_time
           ORDER BY ingested_at DESC, open DESC NULLS LAST, high DESC NULLS LAST,
                    low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
                    volume DESC NULLS LAST) AS rn
  FROM bars_daily WHERE ticker IS NOT NULL
) s WHERE rn = 1
