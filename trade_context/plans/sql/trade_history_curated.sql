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
known AS (
  SELECT DISTINCT translate(trim(isin, ' ' || chr(9) || chr(10) || chr(13)),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id
  FROM instrument_static),
once AS (
  SELECT DISTINCT ON (trade_report_id) *,
    translate(trim(instrument_id, ' ' || chr(9) || chr(10) || chr(13)),
              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id
  FROM trades)
SELECT trade_report_id, trader_id, entity_id, id AS instrument_id, qty, price, trade_date, currency, side
FROM once WHERE trade_date IS NOT NULL AND id IN (SELECT id FROM known WHERE id IS NOT NULL)
