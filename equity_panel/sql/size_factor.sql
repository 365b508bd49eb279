-- with: cross_section
SELECT month, ticker, market_cap, rank() OVER (PARTITION BY month ORDER BY market_cap)::INTEGER AS size_rank
FROM cross_section WHERE market_cap IS NOT NULL
