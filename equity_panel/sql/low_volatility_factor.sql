-- with: cross_base
SELECT date, ticker, vol_60 FROM (
  SELECT date, ticker,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
         stddev_samp(return_pct) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS vol_60
  FROM cross_base
) WHERE n >= 60
