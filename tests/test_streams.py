"""Streaming pipelines: results equal the batch jobs, and a restart repeats and skips nothing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from trade_context.plans import batch
from trade_context.schemas import METRIC_COLUMNS, METRIC_WIRE_NAMES
from trade_context.streaming import (
    append_trade_history,
    read_line_stream,
)
from tests.conftest import rows_multiset

DRAIN = {"availableNow": True}
KEY_COLS = ["seq_no", "id", "entity_id", "instrument_id"]


def _write_part(spark, rows, folder, name):
    """Add files to the watched folder as a new arrival (``name`` labels the arrival in the test only)."""
    rows.write.mode("append").parquet(folder)


def test_trade_history_stream_equals_batch_load(spark, data_root, scratch):
    tables = str(data_root / "odd")
    lines = spark.read.parquet(f"{tables}/trade_report_lines.parquet")
    source = f"{scratch}/lines"
    _write_part(spark, lines.where(F.col("line_id") % 3 == 0), source, "a")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    append_trade_history(read_line_stream(spark, source + "/"), out, cp, trigger=DRAIN).await_all()
    _write_part(spark, lines.where(F.col("line_id") % 3 != 0), source, "b")
    append_trade_history(read_line_stream(spark, source + "/"), out, cp, trigger=DRAIN).await_all()
    landed = spark.read.parquet(f"{out}/history")
    expected = batch.trade_history_load(spark, tables)
    assert rows_multiset(landed.collect()) == rows_multiset(expected.select(*landed.columns).collect())


def _check_documents(rows):
    for row in rows:
        published = json.loads(row.document)
        assert published.pop("id", None) == row.id
        assert published == {METRIC_WIRE_NAMES[c]: row[c] for c in METRIC_COLUMNS}
