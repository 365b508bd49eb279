-- with: fund_store
SELECT * FROM fund_store
