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
v AS (
  SELECT instrument_id, entity_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS volume_year
  FROM trades WHERE entity_id IS NOT NULL AND instrument_id IS NOT NULL AND trade_date >= CAST(DATE '2021-11-30' - INTERVAL 12 MONTH AS DATE)
  GROUP BY 1, 2),
r AS (
  SELECT instrument_id, row_number() OVER (PARTITION BY instrument_id ORDER BY volume_year DESC, entity_id) AS rank,
    entity_id, volume_year
  FROM v WHERE volume_year > 0)
SELECT instrument_id, CAST(rank AS INTEGER) AS rank, entity_id, volume_year FROM r WHERE rank <= 3
