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
  FROM trade_reports)
SELECT entity_id,
  count(*) FILTER (WHERE trade_date >= (DATE '2021-11-30' - 7)) AS trades_week,
  count(*) FILTER (WHERE trade_date >= CAST(DATE '2021-11-30' - INTERVAL 1 MONTH AS DATE)) AS trades_month,
  count(*) FILTER (WHERE trade_date >= CAST(DATE '2021-11-30' - INTERVAL 12 MONTH AS DATE)) AS trades_year,
  CAST(coalesce(sum(qty) FILTER (WHERE trade_date >= (DATE '2021-11-30' - 7)), 0) AS BIGINT) AS volume_week,
  CAST(coalesce(sum(qty) FILTER (WHERE trade_date >= CAST(DATE '2021-11-30' - INTERVAL 1 MONTH AS DATE)), 0) AS BIGINT) AS volume_month,
  CAST(coalesce(sum(qty) FILTER (WHERE trade_date >= CAST(DATE '2021-11-30' - INTERVAL 12 MONTH AS DATE)), 0) AS BIGINT) AS volume_year,
  count(DISTINCT instrument_id) FILTER (WHERE trade_date >= CAST(DATE '2021-11-30' - INTERVAL 12 MONTH AS DATE)) AS instruments_year
FROM trades WHERE entity_id IS NOT NULL
GROUP BY 1
