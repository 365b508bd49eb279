-- with: features
SELECT date, ticker, sector, market_cap_sector_scaled FROM features
