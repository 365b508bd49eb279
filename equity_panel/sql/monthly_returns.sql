-- with: monthly
SELECT * FROM monthly
