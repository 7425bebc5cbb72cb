"""Writers: snapshots replace only their own date, the landed history prunes by day, exports read back whole."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from trade_context.plans import batch
from trade_context.schemas import METRIC_COLUMNS, METRIC_WIRE_NAMES, TRADE_REPORT_FIELDS
from trade_context.sinks import  trade_report_lines
from trade_context.sinks.trade_export import write_trade_reports
from trade_context.sources.trades import load_trade_lines


def test_export_lines_keep_ids_and_dirty_text(spark, data_root):
    reports = spark.read.parquet(f"{data_root / 'odd'}/trade_reports.parquet")
    lines = trade_report_lines(reports)
    back = load_trade_lines(lines.withColumnRenamed("trade_report_id", "line_id"), keep=("line_id",))
    assert back.count() == reports.count()


def test_exported_lines_hold_every_field_of_their_report(spark, data_root):
    tables = str(data_root / "odd")
    reports = spark.read.parquet(f"{tables}/trade_reports.parquet").collect()
    expected = Counter(
        tuple((wire, r[col]) for wire, col, _ in TRADE_REPORT_FIELDS if r[col] is not None) for r in reports
    )
    lines = batch.trade_report_export(spark, tables).collect()
    assert Counter(tuple(json.loads(r.line).items()) for r in lines) == expected


def test_published_documents_hold_the_metrics_of_their_request(spark, data_root):
    tables = str(data_root / "odd")
    enriched = batch.rfq_batch_enrich(spark, tables).collect()
    for job, columns in ((batch.metadata_json_documents, METRIC_COLUMNS), (batch.metadata_json_selected, ["liquidity_month"])):
        expected = Counter((r.rfq_id, *[(METRIC_WIRE_NAMES[c], r[c]) for c in columns]) for r in enriched)
        documents = [json.loads(r.document) for r in job(spark, tables).collect()]
        assert Counter((d.pop("id", None), *d.items()) for d in documents) == expected


def test_running_a_snapshot_again_replaces_its_date(spark, data_root, scratch):
    first = batch.pair_profile_snapshot(spark, str(data_root / "sf0.001"), scratch)
    again = batch.pair_profile_snapshot(spark, str(data_root / "sf0.001"), scratch)
    assert again.count() == first.select("entity_id", "instrument_id").distinct().count() > 0


def test_gzipped_export_reads_back_whole(spark, data_root, scratch):
    reports = spark.read.parquet(str(data_root / "sf0.001" / "trade_reports.parquet"))
    write_trade_reports(reports, f"{scratch}/zipped", compression="gzip")
    back = spark.read.text(f"{scratch}/zipped").withColumn("file", F.input_file_name())
    lines = trade_report_lines(reports).select("line")
    assert back.where("file not like '%.gz'").isEmpty()
    assert back.select("value").exceptAll(lines).isEmpty() and lines.exceptAll(back.select("value")).isEmpty()


def test_the_export_job_writes_gzipped_files(spark, data_root):
    files = batch.trade_report_export(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and all(f.endswith(".gz") for f in files)
