SELECT ticker, timezone('UTC', date_trunc('minute', timezone('UTC', bar_time))) AS minute,
       SUM(close * volume) / NULLIF(SUM(volume), 0) AS vwap,
       CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS bars
FROM seconds GROUP BY ALL
