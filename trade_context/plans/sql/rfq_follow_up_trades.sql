WITH trades AS (
  SELECT trade_report_id, trader_id, entity_id, security_id AS instrument_id, last_qty AS qty, last_px AS price,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND TRY_CAST(split_part(trade_date, '-', 1) AS INTEGER) >= 1
                   AND TRY_CAST(split_part(trade_date, '-', 2) AS INTEGER) BETWEEN 1 AND 12
                   AND TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER) BETWEEN 1 AND 31
              THEN make_date(TRY_CAST(split_part(trade_date, '-', 1) AS INTEGER),
                             TRY_CAST(split_part(trade_date, '-', 2) AS INTEGER), 1)
                   + (TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER) - 1)
         END AS trade_date,
         currency, side
  FROM trade_reports),
r AS (SELECT rfq_id, entity_id, instrument_id, CAST(timezone('UTC', requested_at) AS DATE) AS d FROM quote_requests),
once AS (SELECT DISTINCT ON (trade_report_id) * FROM trades),
k AS (SELECT DISTINCT entity_id, instrument_id, d FROM r),
nearest AS (
  SELECT k.entity_id, k.instrument_id, k.d, min(t.trade_date) AS day
  FROM k JOIN once t ON t.entity_id = k.entity_id AND t.instrument_id = k.instrument_id AND t.trade_date >= k.d
  GROUP BY 1, 2, 3),
found AS (
  SELECT n.entity_id, n.instrument_id, n.d, n.day, count(*) AS trades, sum(t.qty) AS qty
  FROM nearest n JOIN once t ON t.entity_id = n.entity_id AND t.instrument_id = n.instrument_id AND t.trade_date = n.day
  GROUP BY 1, 2, 3, 4)
SELECT rfq_id, r.entity_id, r.instrument_id, r.d AS request_date, f.day AS next_trade_day,
  CAST(f.day - r.d AS INTEGER) AS days_to_trade, CAST(coalesce(f.trades, 0) AS BIGINT) AS next_trades,
  CAST(coalesce(f.qty, 0) AS BIGINT) AS next_qty
FROM r LEFT JOIN found f ON f.entity_id = r.entity_id AND f.instrument_id = r.instrument_id AND f.d = r.d
