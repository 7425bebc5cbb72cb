SELECT rfq_id, side, coalesce(side = 'B', false) AS is_buy, coalesce(side = 'S', false) AS is_sell
FROM quote_requests
