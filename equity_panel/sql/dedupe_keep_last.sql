SELECT batch_id, seq, received_at, trade_date, ticker, name, close FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
  FROM price_bars
) WHERE rn = 1
