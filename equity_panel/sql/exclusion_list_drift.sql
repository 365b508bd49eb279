-- with: excluded
WITH l AS (
  SELECT DISTINCT ticker FROM fetch_requests
  WHERE dataset = 'fundamental' AND error IS NULL
    AND len(list_filter(['bps', 'per', 'pbr', 'eps', 'div_yield', 'dps'],
                        lambda x: NOT list_contains(coalesce(fields, []::VARCHAR[]), x))) > 0
), t AS (SELECT ticker FROM excluded UNION SELECT ticker FROM l)
SELECT t.ticker,
       t.ticker IN (SELECT ticker FROM excluded) AS in_list,
       t.ticker IN (SELECT ticker FROM l) AS lacks_fields,
       t.ticker IN (SELECT ticker FROM fundamentals_raw) AS has_rows,
       t.ticker IN (SELECT ticker FROM ticker_universe) AS listed
FROM t
