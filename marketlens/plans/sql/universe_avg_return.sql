SELECT u.universe, COUNT(DISTINCT g.ticker) AS tickers, COUNT(g.daily_return) AS records,
       AVG(g.daily_return) AS avg_daily_return, AVG(g.volatility_20) AS avg_volatility
FROM (SELECT DISTINCT universe, ticker FROM universes) u JOIN gold g ON g.ticker = u.ticker
GROUP BY u.universe
