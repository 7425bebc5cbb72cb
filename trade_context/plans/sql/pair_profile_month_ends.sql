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
ends AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
  FROM range(DATE '2019-01-01', DATE '2022-01-01', INTERVAL 1 MONTH) AS t(m)),
c AS (
  SELECT e.as_of, t.entity_id, t.instrument_id,
    count(*) FILTER (WHERE t.trade_date >= CAST(e.as_of - INTERVAL 1 MONTH AS DATE)) AS trades_month,
    CAST(coalesce(sum(t.qty) FILTER (WHERE t.trade_date >= CAST(e.as_of - INTERVAL 1 MONTH AS DATE)), 0) AS BIGINT) AS volume_month,
    count(*) AS trades_year,
    CAST(coalesce(sum(t.qty), 0) AS BIGINT) AS volume_year,
    count(*) FILTER (WHERE t.side < 2 AND t.trade_date >= CAST(e.as_of - INTERVAL 1 MONTH AS DATE)) AS b_m,
    count(*) FILTER (WHERE t.side > 1 AND t.trade_date >= CAST(e.as_of - INTERVAL 1 MONTH AS DATE)) AS s_m
  FROM ends e JOIN trades t
    ON t.trade_date <= e.as_of AND t.trade_date >= CAST(e.as_of - INTERVAL 12 MONTH AS DATE)
  WHERE t.entity_id IS NOT NULL AND t.instrument_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT as_of, entity_id, instrument_id, trades_month, volume_month, trades_year, volume_year,
  CAST(coalesce(floor(CAST(b_m AS DOUBLE) / nullif(b_m + s_m, 0) * 100 + 0.5), 0) AS INTEGER) AS buy_pct_month
FROM c WHERE trades_year > 0
