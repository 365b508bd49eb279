-- with: features
SELECT date, ticker, sector, div_yield_scaled, dps_scaled FROM features
