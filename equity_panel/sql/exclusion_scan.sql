-- with: excluded
SELECT ticker FROM excluded
