WITH cal AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) AS pos FROM (SELECT DISTINCT date FROM gold) d),
s AS (SELECT ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS bars FROM gold GROUP BY ticker)
SELECT s.ticker, s.first_date, s.last_date, s.bars,
       b.pos - a.pos + 1 AS expected_days, b.pos - a.pos + 1 - s.bars AS missing_days
FROM s JOIN cal a ON a.date = s.first_date JOIN cal b ON b.date = s.last_date
