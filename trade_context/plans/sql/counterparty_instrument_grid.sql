WITH inst AS (SELECT isin,
  CASE WHEN regexp_full_match(ref_price, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ref_price AS DOUBLE) END AS price
FROM instrument_static WHERE regexp_matches(ref_price, '^[0-9]'))
SELECT c.trader_id, c.legal_entity_id, i.isin, i.price FROM counterparty_static c CROSS JOIN inst i
