-- Wide download to long bars: column <t>__<field>, ticker = upper(<t>) with its last '_' as '.'.
SELECT bar_time,
       MAX(v) FILTER (WHERE field = 'open') AS open,
       MAX(v) FILTER (WHERE field = 'high') AS high,
       MAX(v) FILTER (WHERE field = 'low') AS low,
       MAX(v) FILTER (WHERE field = 'close') AS close,
       MAX(v) FILTER (WHERE field = 'adj_close') AS adj_close,
       MAX(v) FILTER (WHERE field = 'volume') AS volume,
       ticker
FROM (
  SELECT bar_time,
         upper(regexp_replace(split_part(name, '__', 1), '_([^_]*)$', '.\1')) AS ticker,
         split_part(name, '__', 2) AS field, v
  FROM (UNPIVOT quotes_wide ON COLUMNS(* EXCLUDE (bar_time)) INTO NAME name VALUE v)
) cells
GROUP BY bar_time, ticker
