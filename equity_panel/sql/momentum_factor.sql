-- with: cross_section
SELECT c.month, c.ticker,
       CASE WHEN p3.close <> 0 THEN c.close::DOUBLE / p3.close - 1 END AS mom_3m,
       CASE WHEN p6.close <> 0 THEN c.close::DOUBLE / p6.close - 1 END AS mom_6m
FROM cross_section c
LEFT JOIN cross_section p3 ON p3.ticker = c.ticker AND p3.month = (c.month - INTERVAL 3 MONTH)::DATE
LEFT JOIN cross_section p6 ON p6.ticker = c.ticker AND p6.month = (c.month - INTERVAL 6 MONTH)::DATE
