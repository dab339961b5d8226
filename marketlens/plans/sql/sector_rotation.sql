SELECT month, sector, avg_daily_return, records,
       RANK() OVER (PARTITION BY month ORDER BY avg_daily_return DESC) AS sector_rank
FROM (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, sector,
         AVG(daily_return) AS avg_daily_return, COUNT(*) AS records
  FROM gold WHERE sector IS NOT NULL AND daily_return IS NOT NULL
  GROUP BY 1, 2
) m
