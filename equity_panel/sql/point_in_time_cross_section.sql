-- with: excluded
WITH month_ends AS (
  SELECT date_trunc('month', day)::DATE AS month, max(day) AS d FROM market_days
  WHERE is_open AND year(day) = 2024 GROUP BY 1
), cut AS (
  SELECT *, (d + 1)::TIMESTAMP - INTERVAL 9 HOUR AS late FROM month_ends
), batches AS (
  SELECT month, max(batch_id) FILTER (dataset = 'market_cap') AS caps, max(batch_id) FILTER (dataset = 'fundamental') AS funds
  FROM cut JOIN fetch_requests ON requested_at::TIMESTAMP < late GROUP BY month
), listed AS (
  SELECT c.*, u.ticker FROM cut c JOIN ticker_universe u
    ON u.market = 'KOSPI' AND (listed_on IS NULL OR listed_on <= d) AND (delisted_on IS NULL OR delisted_on > d)
  WHERE u.ticker NOT IN (SELECT ticker FROM excluded)
), prices AS (
  SELECT l.month, l.ticker, p.trade_date, p.close FROM listed l JOIN price_bars p
    ON p.ticker = l.ticker AND p.trade_date <= l.d AND p.received_at::TIMESTAMP < l.late AND p.close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.month, l.ticker ORDER BY p.trade_date DESC, p.batch_id DESC, p.seq DESC) = 1
), caps AS (
  SELECT l.month, l.ticker, p.trade_date, p.market_cap FROM listed l JOIN batches b USING (month) JOIN market_caps_raw p
    ON p.ticker = l.ticker AND p.trade_date <= l.d AND p.batch_id <= b.caps
  QUALIFY row_number() OVER (PARTITION BY l.month, l.ticker ORDER BY p.trade_date DESC, p.batch_id DESC, p.seq DESC) = 1
), funds AS (
  SELECT l.month, l.ticker, p.* EXCLUDE (ticker) FROM listed l JOIN batches b USING (month) JOIN fundamentals_raw p
    ON p.ticker = l.ticker AND p.trade_date <= l.d AND p.batch_id <= b.funds
  QUALIFY row_number() OVER (PARTITION BY l.month, l.ticker ORDER BY p.trade_date DESC, p.batch_id DESC, p.seq DESC) = 1
)
SELECT p.month, p.ticker, p.trade_date AS price_date, p.close, c.trade_date AS cap_date, c.market_cap,
       f.trade_date AS fundamentals_date, f.bps, CASE WHEN isfinite(f.per) THEN f.per END AS per,
       CASE WHEN isfinite(f.pbr) THEN f.pbr END AS pbr, f.eps
FROM prices p LEFT JOIN caps c USING (month, ticker) LEFT JOIN funds f USING (month, ticker)
