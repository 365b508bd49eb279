
WITH r AS (
  SELECT DISTINCT ON (batch_id, seq) * FROM price_bars
  WHERE batch_id IN (SELECT batch_id FROM fetch_requests)
)
SELECT trade_date, ticker,
       first(close ORDER BY batch_id, seq) AS first_close,
       last(close ORDER BY batch_id, seq) AS last_close,
       count(DISTINCT close)::BIGINT AS versions
FROM r GROUP BY trade_date, ticker
HAVING count(DISTINCT close) >= 2
