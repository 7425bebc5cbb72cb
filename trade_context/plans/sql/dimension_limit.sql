WITH inst AS (SELECT isin,
  CASE WHEN regexp_full_match(ref_price, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(ref_price AS DOUBLE) END AS price
FROM instrument_static WHERE regexp_matches(ref_price, '^[0-9]')),
cp AS (SELECT trader_id, legal_entity_id, row_number() OVER (ORDER BY trader_id) AS position FROM counterparty_static),
ip AS (SELECT isin, price, row_number() OVER (ORDER BY isin, price NULLS LAST) AS position FROM inst)
SELECT 'counterparty' AS dimension, CAST(position AS INTEGER) AS position, trader_id, legal_entity_id,
  CAST(NULL AS VARCHAR) AS isin, CAST(NULL AS DOUBLE) AS price FROM cp WHERE position <= 10
UNION ALL
SELECT 'instrument', CAST(position AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), isin, price
FROM ip WHERE position <= 10
