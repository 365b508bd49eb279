-- with: features
SELECT date, ticker, sector, per_sector_scaled, eps_sector_scaled FROM features
