-- Rolling 60-row beta of each ticker's daily return (daily bars from seconds) against the index.
WITH d AS (
  SELECT ticker, CAST(timezone('UTC', bar_time) AS DATE) AS date, arg_max(close, bar_time) AS close
  FROM seconds GROUP BY ALL
), r AS (
  SELECT ticker, date,
         (close - LAG(close) OVER w) / NULLIF(LAG(close) OVER w, 0) AS daily_return
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY date)
), m AS (
  SELECT a.ticker, a.date, a.daily_return, i.daily_return AS index_return
  FROM r a JOIN r i ON i.date = a.date AND i.ticker = '^POJUDISI'
  WHERE a.ticker <> '^POJUDISI'
), b AS (
  SELECT *, CASE WHEN daily_return IS NOT NULL AND index_return IS NOT NULL THEN daily_return END AS x,
            CASE WHEN daily_return IS NOT NULL AND index_return IS NOT NULL THEN index_return END AS y
  FROM m
)
SELECT ticker, date, daily_return, index_return,
       COVAR_SAMP(x, y) OVER f / NULLIF(VAR_SAMP(y) OVER f, 0) AS beta_60
FROM b WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
