SELECT trade_report_id, side, coalesce(side < 2, false) AS is_buy, coalesce(side > 1, false) AS is_sell
FROM trade_reports
