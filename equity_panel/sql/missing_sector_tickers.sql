-- with: price_store, sector_map
SELECT p.ticker, u.name, count(*)::BIGINT AS price_rows
FROM price_store p LEFT JOIN ticker_universe u ON p.ticker = u.ticker
WHERE p.ticker NOT IN (SELECT ticker FROM sector_map WHERE ticker IS NOT NULL)
GROUP BY p.ticker, u.name
