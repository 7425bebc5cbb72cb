SELECT row_number() OVER (ORDER BY transact_time, trade_report_id) AS position, trade_report_id, transact_time
FROM trade_reports
