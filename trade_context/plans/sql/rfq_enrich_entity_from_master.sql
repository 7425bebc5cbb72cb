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
q AS (
  SELECT q.rfq_id, q.trader_id, q.entity_id AS requested_entity_id, q.instrument_id,
    CASE WHEN q.entity_id IN (SELECT legal_entity_id FROM counterparty_static) THEN q.entity_id
         ELSE (SELECT min(c.legal_entity_id) FROM counterparty_static c WHERE c.trader_id = q.trader_id) END AS entity_id
  FROM quote_requests q),
r AS (SELECT rfq_id, trader_id, requested_entity_id, entity_id, instrument_id, DATE '2021-11-30' AS d FROM q),
k AS (SELECT DISTINCT entity_id, instrument_id, d FROM r),
pair AS (
  SELECT k.entity_id, k.instrument_id, k.d,
    count(*) FILTER (WHERE t.trade_date >= k.d) AS n_d,
    count(*) FILTER (WHERE t.trade_date >= k.d - 7) AS n_w,
    count(*) FILTER (WHERE t.trade_date >= CAST(k.d - INTERVAL 1 MONTH AS DATE)) AS n_m,
    count(*) FILTER (WHERE t.trade_date >= CAST(k.d - INTERVAL 12 MONTH AS DATE)) AS n_y,
    sum(t.qty) FILTER (WHERE t.trade_date >= k.d - 7) AS q_w,
    sum(t.qty) FILTER (WHERE t.trade_date >= CAST(k.d - INTERVAL 1 MONTH AS DATE)) AS q_m,
    sum(t.qty) FILTER (WHERE t.trade_date >= CAST(k.d - INTERVAL 12 MONTH AS DATE)) AS q_y,
    sum(t.qty) FILTER (WHERE t.trade_date >= CAST(date_trunc('year', k.d) AS DATE)) AS q_ytd,
    count(*) FILTER (WHERE t.side < 2 AND t.trade_date >= k.d - 7) AS b_w,
    count(*) FILTER (WHERE t.side > 1 AND t.trade_date >= k.d - 7) AS s_w,
    count(*) FILTER (WHERE t.side < 2 AND t.trade_date >= CAST(k.d - INTERVAL 1 MONTH AS DATE)) AS b_m,
    count(*) FILTER (WHERE t.side > 1 AND t.trade_date >= CAST(k.d - INTERVAL 1 MONTH AS DATE)) AS s_m,
    sum(CAST(t.price AS DECIMAL(24,6))) FILTER (WHERE t.trade_date >= k.d - 7) AS px_w,
    count(t.price) FILTER (WHERE t.trade_date >= k.d - 7) AS np_w
  FROM k JOIN trades t ON t.entity_id = k.entity_id AND t.instrument_id = k.instrument_id 
  GROUP BY 1, 2, 3),
ki AS (SELECT DISTINCT instrument_id, d FROM r),
inst AS (
  SELECT ki.instrument_id, ki.d,
    sum(t.qty) FILTER (WHERE t.trade_date >= CAST(ki.d - INTERVAL 1 MONTH AS DATE)) AS liq
  FROM ki JOIN trades t ON t.instrument_id = ki.instrument_id 
  GROUP BY 1, 2),
m AS (
  SELECT r.*,
    CAST(coalesce(n_d, 0) AS BIGINT) AS trades_today,
    CAST(coalesce(n_w, 0) AS BIGINT) AS trades_week,
    CAST(coalesce(n_m, 0) AS BIGINT) AS trades_month,
    CAST(coalesce(n_y, 0) AS BIGINT) AS trades_year,
    CAST(coalesce(q_w, 0) AS BIGINT) AS volume_week,
    CAST(coalesce(q_m, 0) AS BIGINT) AS volume_month,
    CAST(coalesce(q_y, 0) AS BIGINT) AS volume_year,
    CAST(coalesce(q_ytd, 0) AS BIGINT) AS volume_ytd,
    CAST(coalesce(liq, 0) AS BIGINT) AS liquidity_month,
    CAST(coalesce(floor(CAST(b_w AS DOUBLE) / nullif(b_w + s_w, 0) * 100 + 0.5), 0) AS INTEGER) AS buy_pct_week,
    CAST(coalesce(floor(CAST(b_m AS DOUBLE) / nullif(b_m + s_m, 0) * 100 + 0.5), 0) AS INTEGER) AS buy_pct_month,
    CAST(coalesce(floor(CAST(px_w AS DOUBLE) / nullif(np_w, 0) + 0.5), 0) AS INTEGER) AS avg_price_week
  FROM r
  LEFT JOIN pair ON pair.entity_id = r.entity_id AND pair.instrument_id = r.instrument_id AND pair.d = r.d
  LEFT JOIN inst ON inst.instrument_id = r.instrument_id AND inst.d = r.d)
SELECT rfq_id, trader_id, requested_entity_id, entity_id AS resolved_entity_id, instrument_id, trades_today, trades_week, trades_month, trades_year, volume_week, volume_month, volume_year, volume_ytd, liquidity_month, buy_pct_week, buy_pct_month, avg_price_week FROM m
