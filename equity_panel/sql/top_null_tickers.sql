-- with: panel
SELECT ticker, total_nulls, row_number() OVER (ORDER BY total_nulls DESC, ticker)::INTEGER AS place
FROM (SELECT ticker, (count_if(date IS NULL) + count_if(name IS NULL) + count_if(sector IS NULL) + count_if(close IS NULL) + count_if(return_pct IS NULL) + count_if(market_cap IS NULL) + count_if(volume IS NULL) + count_if(traded_value IS NULL) + count_if(bps IS NULL) + count_if(per IS NULL) + count_if(pbr IS NULL) + count_if(eps IS NULL) + count_if(div_yield IS NULL) + count_if(dps IS NULL))::BIGINT AS total_nulls FROM panel GROUP BY ticker)
ORDER BY total_nulls DESC, ticker
LIMIT 40
