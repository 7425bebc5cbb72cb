WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND TRY_CAST(split_part(trade_date, '-', 1) AS INTEGER) >= 1
              AND TRY_CAST(split_part(trade_date, '-', 2) AS INTEGER) BETWEEN 1 AND 12
              AND TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER) BETWEEN 1 AND 31
         THEN make_date(TRY_CAST(split_part(trade_date, '-', 1) AS INTEGER),
                        TRY_CAST(split_part(trade_date, '-', 2) AS INTEGER), 1)
              + (TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER) - 1)
    END AS day
  FROM trade_reports),
c AS (
  SELECT
    count(*) AS "rows",
    count(*) - count(DISTINCT trade_report_id) AS resent_copies,
    count(*) FILTER (WHERE trade_date IS NULL OR trade_date = '') AS null_date,
    count(*) FILTER (WHERE trade_date <> '' AND day IS NULL) AS bad_date,
    count(*) FILTER (WHERE day IS NOT NULL AND dayofmonth(day) <> TRY_CAST(split_part(trade_date, '-', 3) AS INTEGER)) AS rolled_date,
    count(*) FILTER (WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT legal_entity_id FROM counterparty_static)) AS unknown_entity,
    count(*) FILTER (WHERE trader_id IS NOT NULL AND trader_id NOT IN (SELECT trader_id FROM counterparty_static)) AS unknown_trader,
    count(*) FILTER (WHERE security_id IS NOT NULL AND security_id NOT IN (SELECT isin FROM instrument_static)) AS unknown_instrument,
    count(*) FILTER (WHERE security_id IS NULL) AS null_instrument,
    count(*) FILTER (WHERE last_qty IS NULL) AS null_qty,
    count(*) FILTER (WHERE last_px IS NULL) AS null_price,
    count(*) FILTER (WHERE last_px < 0) AS negative_price,
    count(*) FILTER (WHERE side IS NULL OR side NOT IN (1, 2)) AS bad_side
  FROM r)
UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE row_count
