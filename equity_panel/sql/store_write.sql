-- with: price_store
SELECT *, strftime(date, '%Y-%m') AS month FROM price_store
