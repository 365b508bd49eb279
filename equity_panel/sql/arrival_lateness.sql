
WITH b AS (
  SELECT DISTINCT ON (batch_id, seq) batch_id, seq, received_at, trade_date FROM price_bars
), l AS (
  SELECT ((received_at + INTERVAL 9 HOUR)::DATE - trade_date)::INTEGER AS lateness_days,
         batch_id IN (SELECT batch_id FROM fetch_requests) AS run
  FROM b
)
SELECT lateness_days, count(*)::BIGINT AS bars, count_if(run)::BIGINT AS run_bars,
       count_if(NOT run)::BIGINT AS live_bars
FROM l GROUP BY lateness_days
