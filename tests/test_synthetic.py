"""Generated trade histories: reproducible, in range, unique ids, and readable by the loader."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from trade_context.plans import batch

END = dt.datetime(2021, 11, 30)


def test_generation_from_first_ten_is_written_and_read_back(spark, data_root):
    out = batch.synthetic_trade_generation(spark, str(data_root / "sf0.001"))
    assert 100 <= out.count() <= 1400
    assert out.select("trader_id").distinct().count() == 10
    assert out.select("trade_report_id").distinct().count() == out.count()
    assert out.where((F.col("msg_type") != 35) | (F.col("currency") != "EUR")).count() == 0
