-- with: mcap_store
SELECT * FROM mcap_store
