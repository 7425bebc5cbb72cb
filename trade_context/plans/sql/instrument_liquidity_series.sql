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
days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2019-01-01', DATE '2022-01-01', INTERVAL 1 DAY) AS t(d)),
s AS (
  SELECT t.instrument_id, days.as_of, CAST(coalesce(sum(t.qty), 0) AS BIGINT) AS liquidity
  FROM days JOIN trades t
    ON t.trade_date <= days.as_of AND t.trade_date >= CAST(days.as_of - INTERVAL 1 MONTH AS DATE)
  WHERE t.instrument_id IS NOT NULL
  GROUP BY 1, 2)
SELECT instrument_id, as_of, liquidity FROM s WHERE liquidity > 0
