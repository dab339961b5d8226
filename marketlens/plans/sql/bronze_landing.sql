SELECT bar_time, open, high, low, close, adj_close, volume, ticker, ingested_at
FROM bars_daily
WHERE bar_time >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND bar_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
