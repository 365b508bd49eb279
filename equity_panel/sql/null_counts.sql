-- with: panel
SELECT ticker,
       count_if(date IS NULL)::BIGINT AS date_nulls,
       count_if(name IS NULL)::BIGINT AS name_nulls,
       count_if(sector IS NULL)::BIGINT AS sector_nulls,
       count_if(close IS NULL)::BIGINT AS close_nulls,
       count_if(return_pct IS NULL)::BIGINT AS return_pct_nulls,
       count_if(market_cap IS NULL)::BIGINT AS market_cap_nulls,
       count_if(volume IS NULL)::BIGINT AS volume_nulls,
       count_if(traded_value IS NULL)::BIGINT AS traded_value_nulls,
       count_if(bps IS NULL)::BIGINT AS bps_nulls,
       count_if(per IS NULL)::BIGINT AS per_nulls,
       count_if(pbr IS NULL)::BIGINT AS pbr_nulls,
       count_if(eps IS NULL)::BIGINT AS eps_nulls,
       count_if(div_yield IS NULL)::BIGINT AS div_yield_nulls,
       count_if(dps IS NULL)::BIGINT AS dps_nulls,
       (count_if(date IS NULL) + count_if(name IS NULL) + count_if(sector IS NULL) + count_if(close IS NULL) + count_if(return_pct IS NULL) + count_if(market_cap IS NULL) + count_if(volume IS NULL) + count_if(traded_value IS NULL) + count_if(bps IS NULL) + count_if(per IS NULL) + count_if(pbr IS NULL) + count_if(eps IS NULL) + count_if(div_yield IS NULL) + count_if(dps IS NULL))::BIGINT AS total_nulls
FROM panel GROUP BY ticker
