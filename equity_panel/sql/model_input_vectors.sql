-- with: features
SELECT date, ticker, sector,
       [close_scaled, market_cap_sector_scaled, market_cap_scaled, volume_scaled,
        traded_value_scaled, per_sector_scaled, eps_sector_scaled, pbr_sector_scaled,
        bps_sector_scaled, div_yield_scaled, dps_scaled]::DOUBLE[] AS features
FROM features
