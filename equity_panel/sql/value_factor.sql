-- with: cross_section
SELECT month, ticker, pbr, per,
       CASE WHEN pbr > 0 THEN rank() OVER (PARTITION BY month, pbr > 0 ORDER BY pbr) END::INTEGER AS pbr_rank,
       CASE WHEN per > 0 THEN rank() OVER (PARTITION BY month, per > 0 ORDER BY per) END::INTEGER AS per_rank
FROM cross_section WHERE pbr > 0 OR per > 0
