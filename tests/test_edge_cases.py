"""Edge cases of the metric rules: bounds, open upper bound, year-to-date start, rounding, keys and repeats."""

from __future__ import annotations

import datetime as dt
import json

from trade_context import enrich
from trade_context.schemas import METRIC_COLUMNS, METRIC_TYPES
from trade_context.sources.trades import empty_history
from tests.trade_sets import DIARY_DAY, ENTITY, INSTRUMENT, diary_lines, history_from_lines, report_line, request

AS_OF = dt.date(2021, 7, 30)


def _one(spark, scratch, lines, as_of=AS_OF, **kw):
    history = history_from_lines(spark, scratch, lines)
    return enrich(request(spark), history, as_of=as_of, **kw).first()


def test_week_spans_eight_dates(spark, scratch):
    row = _one(spark, scratch, [report_line(date="2021-07-23"), report_line(date="2021-07-22")])
    assert row.trades_week == 1


def test_month_bound_clamps_to_month_end(spark, scratch):
    row = _one(spark, scratch, [report_line(date="2021-02-28"), report_line(date="2021-02-27")], as_of=dt.date(2021, 3, 31))
    assert row.trades_month == 1


def test_future_trades_count_without_upper_bound(spark, scratch):
    lines = [report_line(date="2021-07-31")]
    assert _one(spark, scratch, lines).trades_today == 1
    assert _one(spark, scratch, lines, point_in_time=True).trades_today == 0


def test_year_to_date_start_may_lie_over_a_year_back(spark, scratch):
    row = _one(spark, scratch, diary_lines(), as_of=DIARY_DAY, ytd_start=dt.date(2021, 3, 30))
    assert row.volume_ytd == 201 and row.volume_year == 170


def test_average_price_ties_go_up(spark, scratch):
    assert _one(spark, scratch, [report_line(price=-2.0), report_line(price=-3.0)]).avg_price_week == -2
    assert _one(spark, scratch, [report_line(price=2.0), report_line(price=3.0)]).avg_price_week == 3


def test_average_ignores_missing_prices(spark, scratch):
    assert _one(spark, scratch, [report_line(price=10.0), report_line(price=None)]).avg_price_week == 10


def test_bias_order_of_operations(spark, scratch):
    lines = [report_line(side=1, report_id=i) for i in range(23)] + [report_line(side=2, report_id=100 + i) for i in range(17)]
    assert _one(spark, scratch, lines).buy_pct_week == 57


def test_odd_sides(spark, scratch):
    row = _one(spark, scratch, [report_line(side=0), report_line(side=5), report_line(side=None)])
    assert row.buy_pct_week == 50
    assert row.trades_week == 3


def test_unknown_or_null_entity_still_gets_liquidity(spark, scratch):
    history = history_from_lines(spark, scratch, diary_lines())
    reqs = spark.createDataFrame(
        [("unknown", 42, INSTRUMENT), ("null", None, INSTRUMENT)], "rfq_id string, entity_id long, instrument_id string"
    )
    for row in enrich(reqs, history, as_of=DIARY_DAY).collect():
        assert row.liquidity_month == 136
        assert all(row[c] == 0 for c in METRIC_COLUMNS if c != "liquidity_month")


def test_empty_history_gives_typed_zeros(spark):
    out = enrich(request(spark), empty_history(spark), as_of=DIARY_DAY)
    row = out.first()
    assert all(row[c] == 0 for c in METRIC_COLUMNS)
    types = {f.name: f.dataType for f in out.schema.fields}
    assert all(types[c] == METRIC_TYPES[c] for c in METRIC_COLUMNS)


def test_instrument_text_is_data_not_code(spark, scratch):
    history = history_from_lines(spark, scratch, diary_lines())
    row = enrich(request(spark, instrument="x' OR '1'='1"), history, as_of=DIARY_DAY).first()
    assert all(row[c] == 0 for c in METRIC_COLUMNS)


def test_repeated_requests_are_each_answered(spark, scratch):
    history = history_from_lines(spark, scratch, diary_lines())
    rows = enrich(request(spark, n=2), history, as_of=DIARY_DAY).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert rows[0].trades_week == 5


def test_mask_bits_above_the_groups_are_ignored(spark, scratch):
    history = history_from_lines(spark, scratch, diary_lines())
    assert enrich(request(spark), history, as_of=DIARY_DAY, metrics=32 | 4).columns[-1] == "liquidity_month"
    assert enrich(request(spark), history, as_of=DIARY_DAY, metrics=0).columns == ["rfq_id", "entity_id", "instrument_id"]


def test_misspelled_instrument_key_loads_as_null(spark, scratch):
    history = history_from_lines(spark, scratch, [report_line(instrument_key="SecurityId")])
    row = history.first()
    assert row.instrument_id is None and row.entity_id == ENTITY
