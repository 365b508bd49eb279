-- with: feature_inputs
WITH t AS (
  SELECT ticker,
         quantile_cont(l_vol, 0.25) AS v25, quantile_cont(l_vol, 0.5) AS v50, quantile_cont(l_vol, 0.75) AS v75,
         quantile_cont(l_tv, 0.25) AS t25, quantile_cont(l_tv, 0.5) AS t50, quantile_cont(l_tv, 0.75) AS t75
  FROM feature_inputs GROUP BY ticker
), s AS (
  SELECT sector, avg(per) AS per_m, stddev_pop(per) AS per_sd, avg(eps) AS eps_m, stddev_pop(eps) AS eps_sd,
         min(div_yield) AS div_min, max(div_yield) AS div_max, min(dps) AS dps_min, max(dps) AS dps_max
  FROM feature_inputs WHERE sector IS NOT NULL GROUP BY sector
)
SELECT f.date, f.ticker, f.sector,
       (f.l_vol - t.v50) / (CASE WHEN t.v75 - t.v25 < 2.220446049250313e-15 THEN 1 ELSE t.v75 - t.v25 END) AS volume_ticker_scaled,
       (f.l_tv - t.t50) / (CASE WHEN t.t75 - t.t25 < 2.220446049250313e-15 THEN 1 ELSE t.t75 - t.t25 END) AS traded_value_ticker_scaled,
       (f.per - s.per_m) / (CASE WHEN s.per_sd < 2.220446049250313e-15 THEN 1 ELSE s.per_sd END) AS per_sector_z,
       (f.eps - s.eps_m) / (CASE WHEN s.eps_sd < 2.220446049250313e-15 THEN 1 ELSE s.eps_sd END) AS eps_sector_z,
       (f.div_yield - s.div_min) / (CASE WHEN s.div_max - s.div_min < 2.220446049250313e-15 THEN 1 ELSE s.div_max - s.div_min END) AS div_yield_sector_scaled,
       (f.dps - s.dps_min) / (CASE WHEN s.dps_max - s.dps_min < 2.220446049250313e-15 THEN 1 ELSE s.dps_max - s.dps_min END) AS dps_sector_scaled
FROM feature_inputs f
LEFT JOIN t ON f.ticker = t.ticker
LEFT JOIN s ON f.sector = s.sector
