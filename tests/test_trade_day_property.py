"""The lenient trade-day reader against a plain Python statement of the rule, on generated texts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trade_context.functions import lenient_trade_day

RULE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def expected_day(text: str | None) -> dt.date | None:
    if text is None:
        return None
    m = RULE.fullmatch(text)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    if y < 1 or not 1 <= mo <= 12 or not 1 <= d <= 31:
        return None
    return dt.date(y, mo, 1) + dt.timedelta(days=d - 1)


def _part(width_max: int, lo: int, hi: int):
    return st.integers(lo, hi).flatmap(
        lambda v: st.sampled_from([str(v), str(v).zfill(2), str(v).zfill(width_max)])
    )


date_like = st.builds(
    lambda y, m, d, sep1, sep2, pad: f"{pad}{y}{sep1}{m}{sep2}{d}",
    st.integers(0, 9999).map(lambda v: str(v).zfill(4)) | st.integers(0, 99999).map(str),
    _part(3, 0, 14),
    _part(3, 0, 33),
    st.sampled_from(["-", "-", "-", "/", ""]),
    st.sampled_from(["-", "-", "-", "/", ""]),
    st.sampled_from(["", "", "", " "]),
)
texts = st.lists(date_like | st.text(max_size=12) | st.none(), min_size=50, max_size=200)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_reader_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", lenient_trade_day(F.col("t")).alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected_day(v), v
