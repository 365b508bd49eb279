-- with: features
SELECT date, ticker, sector, volume_scaled FROM features
