-- with: panel
SELECT * FROM panel
