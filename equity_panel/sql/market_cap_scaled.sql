-- with: features
SELECT date, ticker, sector, market_cap_scaled FROM features
