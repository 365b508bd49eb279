SELECT batch_id, seq, trade_date, ticker, name, bps,
       CASE WHEN isfinite(per) THEN per END AS per,
       CASE WHEN isfinite(pbr) THEN pbr END AS pbr,
       eps,
       CASE WHEN isfinite(div_yield) THEN div_yield END AS div_yield,
       dps
FROM fundamentals_raw
