"""Schemas and wire-name maps of the trade history, quote requests and published metrics.

Wire names are the field names used on the trade capture report feed, on the request feed and in the published
metadata documents. Column names are the snake_case names used inside Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trade capture report: (wire name, column name, type), in the report's field order.
TRADE_REPORT_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("TraderId", "trader_id", T.LongType()),
    ("EntityId", "entity_id", T.LongType()),
    ("MsgType", "msg_type", T.IntegerType()),
    ("TradeReportId", "trade_report_id", T.LongType()),
    ("PreviouslyReported", "previously_reported", T.StringType()),
    ("SecurityID", "security_id", T.StringType()),
    ("SecurityIdSource", "security_id_source", T.IntegerType()),
    ("LastQty", "last_qty", T.LongType()),
    ("LastPx", "last_px", T.DoubleType()),
    ("TradeDate", "trade_date", T.StringType()),
    ("TransactTime", "transact_time", T.StringType()),
    ("NoSides", "no_sides", T.IntegerType()),
    ("Side", "side", T.IntegerType()),
    ("OrderID", "order_id", T.LongType()),
    ("Currency", "currency", T.StringType()),
]

TRADE_REPORT_SCHEMA = T.StructType([T.StructField(col, typ) for _, col, typ in TRADE_REPORT_FIELDS])

# The eight columns of the trade history that the metrics read.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("trader_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("side", T.IntegerType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Wire key of each history column on a trade capture report line.
HISTORY_WIRE_KEYS = {
    "trader_id": "TraderId",
    "entity_id": "EntityId",
    "instrument_id": "SecurityID",
    "qty": "LastQty",
    "price": "LastPx",
    "trade_date": "TradeDate",
    "currency": "Currency",
    "side": "Side",
}

# Request for quote: (wire name, column name, type).
RFQ_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("id", "id", T.StringType()),
    ("traderId", "trader_id", T.LongType()),
    ("entityId", "entity_id", T.LongType()),
    ("instrumentId", "instrument_id", T.StringType()),
    ("qty", "qty", T.LongType()),
    ("price", "price", T.DoubleType()),
    ("side", "side", T.StringType()),
]
RFQ_SCHEMA = T.StructType([T.StructField(col, typ) for _, col, typ in RFQ_FIELDS])

# Published metric: (column name, wire name, type), in publishing order.
METRIC_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("trades_today", "tradesWithEntityToday", T.LongType()),
    ("trades_week", "tradesWithEntityPastWeek", T.LongType()),
    ("trades_month", "tradesWithEntityPastMonth", T.LongType()),
    ("trades_year", "tradesWithEntityPastYear", T.LongType()),
    ("volume_week", "qtyLastWeek", T.LongType()),
    ("volume_month", "qtyLastMonth", T.LongType()),
    ("volume_year", "qtyLastYear", T.LongType()),
    ("volume_ytd", "volumeTradedYearToDate", T.LongType()),
    ("liquidity_month", "liquidityVolume", T.LongType()),
    ("buy_pct_week", "tradeBiasBuyPercentagePastWeek", T.IntegerType()),
    ("buy_pct_month", "tradeBiasBuyPercentagePastMonth", T.IntegerType()),
    ("avg_price_week", "averageTradedPrice", T.IntegerType()),
]
METRIC_COLUMNS = [c for c, _, _ in METRIC_FIELDS]
METRIC_WIRE_NAMES = {c: w for c, w, _ in METRIC_FIELDS}
METRIC_TYPES = {c: t for c, _, t in METRIC_FIELDS}

# Counterparty and instrument master files.
COUNTERPARTY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("trader_id", T.StringType()),
        T.StructField("trader_name", T.StringType()),
        T.StructField("legal_entity_id", T.StringType()),
        T.StructField("legal_entity_name", T.StringType()),
    ]
)
INSTRUMENT_CSV_COLUMNS = [
    "isin",
    "short_name",
    "issuer",
    "cfi_code",
    "currency",
    "country",
    "coupon",
    "issue_date",
    "maturity_date",
    "ref_price",
    "venue",
]
INSTRUMENT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INSTRUMENT_CSV_COLUMNS])
