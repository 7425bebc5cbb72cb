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
SELECT instrument_id, trade_date AS trade_day, count(*) AS trades, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty_sum,
  count(DISTINCT entity_id) AS entities
FROM trades WHERE instrument_id IS NOT NULL AND trade_date IS NOT NULL
GROUP BY 1, 2
