-- Gold indicators per ticker over {source} in {order} order; frame N = current row + N preceding.
-- Placeholders: {source}, {order}, {sma}, {rsi}, {vol}.
SELECT *,
       CASE WHEN z_score > 2 THEN 'SPIKE' WHEN z_score < -2 THEN 'CRASH' ELSE 'NORMAL' END
         AS anomaly_flag
FROM (
  SELECT *, 100.0 - 100.0 / (1.0 + rs) AS rsi,
         (daily_return - mean_return) / NULLIF(std_return, 0) AS z_score
  FROM (
    SELECT *, avg_gain / NULLIF(avg_loss, 0) AS rs, volatility_{vol} AS std_return
    FROM (
      SELECT *,
             AVG(close) OVER (PARTITION BY ticker ORDER BY {order}
                              ROWS BETWEEN {sma} PRECEDING AND CURRENT ROW) AS sma_{sma},
             (close - open) / NULLIF(open, 0) AS price_change,
             AVG(gain) OVER (PARTITION BY ticker ORDER BY {order}
                             ROWS BETWEEN {rsi} PRECEDING AND CURRENT ROW) AS avg_gain,
             AVG(loss) OVER (PARTITION BY ticker ORDER BY {order}
                             ROWS BETWEEN {rsi} PRECEDING AND CURRENT ROW) AS avg_loss,
             STDDEV_SAMP(daily_return) OVER (PARTITION BY ticker ORDER BY {order}
                             ROWS BETWEEN {vol} PRECEDING AND CURRENT ROW) AS volatility_{vol},
             (high - low) / NULLIF(close, 0) AS daily_range,
             AVG(daily_return) OVER (PARTITION BY ticker ORDER BY {order}
                             ROWS BETWEEN {vol} PRECEDING AND CURRENT ROW) AS mean_return
      FROM (
        SELECT *, (close - prev_close) / NULLIF(prev_close, 0) AS daily_return,
               CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0.0 END AS gain,
               CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0.0 END AS loss
        FROM (
          SELECT *, LAG(close) OVER (PARTITION BY ticker ORDER BY {order}) AS prev_close
          FROM {source}
        ) lagged
      ) stepped
    ) rolled
  ) ratios
) scored
