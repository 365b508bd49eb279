-- with: params, end_day, kospi, kospi_fund, failed_requests
SELECT f.dataset, f.ticker, f.reason AS error, f.batch_id, f.window_start, f.window_end
FROM failed_requests f, params, end_day
WHERE f.window_start <= e AND f.window_end >= as_of - 365
  AND ((f.dataset IN ('price', 'market_cap') AND f.ticker IN (SELECT ticker FROM kospi))
       OR (f.dataset = 'fundamental' AND f.ticker IN (SELECT ticker FROM kospi_fund)))
