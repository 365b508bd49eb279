-- with: features
SELECT date, ticker, sector, pbr_sector_scaled, bps_sector_scaled FROM features
