-- with: panel
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY name ASC NULLS LAST, date, ticker, sector ASC NULLS LAST)::BIGINT AS position
  FROM panel
) WHERE position <= 5
