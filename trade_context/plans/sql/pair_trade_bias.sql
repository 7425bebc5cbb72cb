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
c AS (
  SELECT entity_id, instrument_id,
    count(*) FILTER (WHERE side < 2 AND trade_date >= (DATE '2021-11-30' - 7)) AS b_w,
    count(*) FILTER (WHERE side > 1 AND trade_date >= (DATE '2021-11-30' - 7)) AS s_w,
    count(*) FILTER (WHERE side < 2 AND trade_date >= CAST(DATE '2021-11-30' - INTERVAL 1 MONTH AS DATE)) AS b_m,
    count(*) FILTER (WHERE side > 1 AND trade_date >= CAST(DATE '2021-11-30' - INTERVAL 1 MONTH AS DATE)) AS s_m
  FROM trades WHERE entity_id IS NOT NULL AND instrument_id IS NOT NULL
  GROUP BY 1, 2)
SELECT entity_id, instrument_id,
  CAST(coalesce(floor(CAST(b_w AS DOUBLE) / nullif(b_w + s_w, 0) * 100 + 0.5), 0) AS INTEGER) AS buy_pct_week,
  CAST(coalesce(floor(CAST(b_m AS DOUBLE) / nullif(b_m + s_m, 0) * 100 + 0.5), 0) AS INTEGER) AS buy_pct_month
FROM c
