SELECT ticker, CAST(timezone('UTC', bar_time) AS DATE) AS date,
       arg_min(open, bar_time) AS open, MAX(high) AS high, MIN(low) AS low,
       arg_max(close, bar_time) AS close, arg_max(adj_close, bar_time) AS adj_close,
       CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS bars
FROM seconds GROUP BY ALL
