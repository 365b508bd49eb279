-- with: price_store
SELECT * FROM price_store
