"""All twelve metrics of the diary, worked out by hand, through the JSON-lines loader and the enrichment."""

from __future__ import annotations

import datetime as dt

import pytest

from trade_context import enrich
from trade_context.schemas import METRIC_COLUMNS
from tests.trade_sets import (
    DIARY_DAY,
    ENTITY,
    INSTRUMENT,
    OTHER_ENTITY,
    OTHER_INSTRUMENT,
    diary_lines,
    history_from_lines,
    request,
)

COUNTS = ["trades_today", "trades_week", "trades_month", "trades_year"]
VOLUMES = ["volume_week", "volume_month", "volume_year", "volume_ytd", "liquidity_month"]
RATIOS = ["buy_pct_week", "buy_pct_month", "avg_price_week"]

# entity, instrument, day, whether later trades are left out; then the values of COUNTS, VOLUMES and RATIOS
ANSWERS = [
    # 5 of the week: 3 buys (side 0 is one) and 2 sales at a mean of 12.45; of the month 4 buys and 3 sales
    (ENTITY, INSTRUMENT, DIARY_DAY, False, [2, 5, 7, 10], [69, 99, 170, 118, 136], [60, 57, 12]),
    # without the trade of 2 April, at a mean of 12.5625
    (ENTITY, INSTRUMENT, DIARY_DAY, True, [1, 4, 6, 9], [26, 56, 127, 75, 93], [50, 50, 13]),
    # a month later only 31 March and 2 April are left in the month, and 31 March 2021 has left the year
    (ENTITY, INSTRUMENT, dt.date(2022, 4, 30), False, [0, 0, 2, 9], [0, 50, 141, 118, 50], [0, 100, 0]),
    (OTHER_ENTITY, INSTRUMENT, DIARY_DAY, False, [0, 0, 1, 1], [0, 37, 37, 37, 136], [0, 0, 0]),
    # 30 February is 2 March
    (ENTITY, OTHER_INSTRUMENT, dt.date(2022, 3, 9), True, [0, 1, 1, 1], [41, 41, 41, 41, 41], [100, 100, 4]),
    (ENTITY, OTHER_INSTRUMENT, dt.date(2022, 3, 10), True, [0, 0, 1, 1], [0, 41, 41, 41, 41], [0, 100, 0]),
]


@pytest.mark.parametrize("entity,instrument,as_of,point_in_time,counts,volumes,ratios", ANSWERS)
def test_diary(spark, scratch, entity, instrument, as_of, point_in_time, counts, volumes, ratios):
    history = history_from_lines(spark, scratch, diary_lines())
    row = enrich(request(spark, entity, instrument), history, as_of=as_of, point_in_time=point_in_time).first()
    expected = dict(zip(COUNTS + VOLUMES + RATIOS, counts + volumes + ratios, strict=True))
    assert {c: row[c] for c in METRIC_COLUMNS} == expected


def test_loader_reads_every_history_column(spark, scratch):
    loaded = history_from_lines(spark, scratch, diary_lines())
    row = loaded.where("qty = 41").first().asDict()
    assert row == {
        "trader_id": 905, "entity_id": 71, "instrument_id": "ZZ00000BOND2", "qty": 41, "price": 4.0,
        "trade_date": dt.date(2022, 3, 2), "currency": "CHF", "side": 1,
    }
    assert loaded.count() == 14 and loaded.where("trade_date is null").count() == 1
