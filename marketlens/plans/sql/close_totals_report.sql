SELECT b.ticker, SUM(b.close) AS sum_close, m.sector
FROM bars_daily b LEFT JOIN sector_map m ON m.ticker = b.ticker
WHERE b.ticker IS NOT NULL AND b.close IS NOT NULL
GROUP BY b.ticker, m.sector
