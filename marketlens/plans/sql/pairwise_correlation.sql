WITH t AS (SELECT DISTINCT ticker FROM gold),
r AS (SELECT ticker, date, daily_return AS x FROM gold WHERE daily_return IS NOT NULL),
c AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, COUNT(*) AS n,
         COVAR_POP(a.x, b.x) AS cv, STDDEV_POP(a.x) AS sa, STDDEV_POP(b.x) AS sb
  FROM r a JOIN r b ON a.date = b.date AND a.ticker < b.ticker
  GROUP BY a.ticker, b.ticker
)
SELECT p.ticker_a, p.ticker_b,
       CASE WHEN c.n >= 2 AND c.sa > 0 AND c.sb > 0 THEN c.cv / (c.sa * c.sb) END AS correlation
FROM (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b FROM t a JOIN t b ON a.ticker < b.ticker) p
LEFT JOIN c ON c.ticker_a = p.ticker_a AND c.ticker_b = p.ticker_b
