-- with: features
SELECT date, ticker, sector, traded_value_scaled FROM features
