-- with: params, end_day
SELECT dataset, hwm AS high_water_mark, e AS end_day,
       coalesce(hwm + 1, as_of - 365) AS start_day,
       coalesce(hwm IS NOT NULL AND e IS NOT NULL AND hwm >= e, false) AS is_fresh
FROM (
  SELECT 'price' AS dataset, (SELECT max(trade_date) FROM price_bars) AS hwm
  UNION ALL SELECT 'fundamental', (SELECT max(trade_date) FROM fundamentals_raw)
  UNION ALL SELECT 'market_cap', (SELECT max(trade_date) FROM market_caps_raw)
), params, end_day
