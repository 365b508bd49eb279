-- with: feature_inputs
WITH long AS (
  SELECT 'close_scaled' AS feature, 'ticker' AS grouping, ticker AS group_value, close::DOUBLE AS x FROM feature_inputs
  UNION ALL SELECT 'market_cap_sector_scaled', 'sector', sector, l_mcap FROM feature_inputs WHERE sector IS NOT NULL
  UNION ALL SELECT 'market_cap_scaled', 'all', NULL, l_mcap FROM feature_inputs
  UNION ALL SELECT 'volume_scaled', 'all', NULL, l_vol FROM feature_inputs
  UNION ALL SELECT 'traded_value_scaled', 'ticker', ticker, l_tv FROM feature_inputs
  UNION ALL SELECT 'per_sector_scaled', 'sector', sector, per FROM feature_inputs WHERE sector IS NOT NULL
  UNION ALL SELECT 'eps_sector_scaled', 'sector', sector, eps::DOUBLE FROM feature_inputs WHERE sector IS NOT NULL
  UNION ALL SELECT 'pbr_sector_scaled', 'ticker', ticker, pbr FROM feature_inputs
  UNION ALL SELECT 'bps_sector_scaled', 'ticker', ticker, bps::DOUBLE FROM feature_inputs
  UNION ALL SELECT 'div_yield_scaled', 'all', NULL, div_yield FROM feature_inputs
  UNION ALL SELECT 'dps_scaled', 'all', NULL, dps::DOUBLE FROM feature_inputs
)
SELECT feature, grouping, group_value, count(x)::BIGINT AS n, min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       avg(x) AS mean, stddev_pop(x) AS sd
FROM long
GROUP BY feature, grouping, group_value
HAVING count(x) > 0
