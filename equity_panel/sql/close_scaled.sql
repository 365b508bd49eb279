-- with: features
SELECT date, ticker, sector, close_scaled FROM features
