-- with: sector_map
SELECT ticker, count(*)::BIGINT AS sheet_rows, count(DISTINCT sector)::BIGINT AS sectors,
       count(DISTINCT sector) > 1 AS conflicting
FROM sector_map GROUP BY ticker HAVING count(*) >= 2
