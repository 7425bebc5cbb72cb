WITH trades AS (
  SELECT DISTINCT trade_report_id, transact_time, entity_id, security_id AS instrument_id, last_qty, last_px, side,
         CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND TRY_CAST(split_part(trade_date, '-', 1) AS INTEGER) >= 1
                   AND TRY_CAST(split_part(trade_date, '-', 2) AS INTEGER) BETWEEN 1 AND 12
                   AND TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER) BETWEEN 1 AND 31
              THEN make_date(TRY_CAST(split_part(trade_date, '-', 1) AS INTEGER),
                             TRY_CAST(split_part(trade_date, '-', 2) AS INTEGER), 1)
                   + (TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER) - 1)
         END AS trade_day
  FROM trade_reports),
r AS (SELECT rfq_id, entity_id, instrument_id, CAST(timezone('UTC', requested_at) AS DATE) AS request_date FROM quote_requests),
ranked AS (
  SELECT k.*, t.* EXCLUDE (entity_id, instrument_id),
    CAST(row_number() OVER (PARTITION BY k.entity_id, k.instrument_id, k.request_date
      ORDER BY trade_day DESC, transact_time DESC NULLS LAST, trade_report_id DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT entity_id, instrument_id, request_date FROM r) k
  JOIN trades t ON t.entity_id = k.entity_id AND t.instrument_id = k.instrument_id AND t.trade_day <= k.request_date)
SELECT rfq_id, entity_id, instrument_id, request_date, rank, trade_report_id, trade_day, side, last_qty, last_px
FROM r JOIN ranked USING (entity_id, instrument_id, request_date)
WHERE rank <= 5
