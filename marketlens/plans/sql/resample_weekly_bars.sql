SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS week_start, arg_max(sector, date) AS sector,
       arg_min(open, date) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max(close, date) AS close, arg_max(adj_close, date) AS adj_close,
       CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS bars
FROM silver GROUP BY ticker, week_start
