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
inst AS (SELECT isin,
  CASE WHEN regexp_full_match(ref_price, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ref_price AS DOUBLE) END AS price
FROM instrument_static WHERE regexp_matches(ref_price, '^[0-9]')),
ref AS (SELECT isin, CASE WHEN min(price) = max(price) THEN min(price) END AS ref_price FROM inst GROUP BY 1),
w AS (
  SELECT q.rfq_id, q.instrument_id, q.price, q.entity_id,
    (SELECT sum(CAST(t.price AS DECIMAL(24,6))) FROM trades t
      WHERE t.entity_id = q.entity_id AND t.instrument_id = q.instrument_id AND t.trade_date >= (DATE '2021-11-30' - 7)) AS px,
    (SELECT count(t.price) FROM trades t
      WHERE t.entity_id = q.entity_id AND t.instrument_id = q.instrument_id AND t.trade_date >= (DATE '2021-11-30' - 7)) AS n
  FROM quote_requests q)
SELECT w.rfq_id, w.instrument_id, w.price, ref.ref_price,
  CAST(coalesce(floor(CAST(px AS DOUBLE) / nullif(n, 0) + 0.5), 0) AS INTEGER) AS avg_price_week
FROM w LEFT JOIN ref ON ref.isin = w.instrument_id
