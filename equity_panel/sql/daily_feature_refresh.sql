-- with: features
SELECT * FROM features
