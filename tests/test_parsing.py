"""Reading request messages and trade export lines: what is accepted, rejected or blank."""

from __future__ import annotations
from trade_context.sources.trades import BLANK, LOADED, REJECTED, load_summary, parse_trade_lines

# Made-up request messages for the tests.
MESSAGES = [
    (1, "{'id':'RQ-7','traderId':6300100200300400503,'entityId':4100200300400500601,'instrumentId':'XS9900000041','qty':70000,'price':87.25,'side':'B'}", True),
    (2, '{"id":"D1","traderId":"7","entityId":"8","instrumentId":"X","qty":"50000","price":"99.5","side":"S"}', True),
    (3, "{id: 'BARE', traderId: 1, entityId: 2, instrumentId: 'I', qty: 3, price: 4, side: 'b'}", True),
    (4, "{'id':'FRAC','qty':5.0}", False),
    (5, "{'id':'EXP','qty':5e3}", False),
    (6, "{'id':'BADPX','price':'abc'}", False),
    (7, "{}", True),
    (8, "", False),
    (9, "   ", False),
    (10, "hello", False),
    (11, "[]", False),
    (12, "null", False),
    (13, "{'id':'TRUNC','qty':1", False),
    (14, "{'id':'TWO'} {'id':'THREE'}", False),
    (15, "{'id':'TAIL'} trailing", False),
    (16, "{'id':'NULLS','traderId':null,'side':null}", True),
    (17, "{'id':'EXTRA','note':'a long note','qty':10}", True),
    (18, "{'id':'BIG','entityId':99999999999999999999}", False),
    (19, "'{}'", False),
]


# Made-up trade export lines for the tests.
LINES = [
    (1, "{'TraderId':1,'EntityId':2,'SecurityID':'I','LastQty':5,'LastPx':1.5,'TradeDate':'2021-02-30','Side':1,'Currency':'EUR'}", LOADED),
    (2, '{"TraderId":1,"SecurityID":"I","TradeDate":"2021-07-30","Venue":"VNA"}', LOADED),
    (3, "{}", LOADED),
    (4, "", BLANK),
    (5, " \t ", BLANK),
    (6, "# trade capture export comment text", REJECTED),
    (7, "{'TraderId':1,'EntityId':", REJECTED),
    (8, "{'TraderId':1}{'TraderId':2}", REJECTED),
    (9, "{'SecurityId':'lower-case key'}", LOADED),
    (10, "{TraderId: 1, SecurityID: 'bare names'}", REJECTED),
]


def test_trade_line_status(spark):
    df = spark.createDataFrame([(i, "f.json", t) for i, t, _ in LINES], "line_id long, file_name string, line string")
    got = {r.line_id: r.load_status for r in parse_trade_lines(df).collect()}
    assert got == {i: s for i, _, s in LINES}
    summary = load_summary(df).first()
    assert (summary.record_count, summary.rejected_count) == (4, 4)
    assert summary.schema == (
        "struct<line_id:bigint,trader_id:bigint,entity_id:bigint,instrument_id:string,qty:bigint,price:double,"
        "trade_date:date,currency:string,side:int>"
    )
