-- Equal-weighted daily return index per sector, based at 100 (running product of 1 + mean return).
SELECT sector, date, constituents, avg_daily_return,
       100.0 * EXP(SUM(LN(1.0 + avg_daily_return)) OVER (PARTITION BY sector ORDER BY date
                                                         ROWS UNBOUNDED PRECEDING)) AS index_level
FROM (
  SELECT sector, date, COUNT(*) AS constituents, AVG(daily_return) AS avg_daily_return
  FROM gold WHERE sector IS NOT NULL AND daily_return IS NOT NULL
  GROUP BY sector, date
) d
