"""Continuous loading of trade export lines into the trade history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trade_context.sources.trades import REJECTED, history_from_parsed_lines, parse_trade_lines
from trade_context.streaming.rfq_stream import DEFAULT_TRIGGER, StreamRun, _sink, file_source_path

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_stream(spark: SparkSession, path: str, *, fmt: str = "parquet", schema: T.StructType = LINE_SCHEMA) -> DataFrame:
    """Arriving trade export lines as a streaming DataFrame with a fixed schema."""
    return spark.readStream.schema(schema).format(fmt).load(file_source_path(path))


def append_trade_history(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, *, trigger: dict = DEFAULT_TRIGGER
) -> StreamRun:
    """Append each arriving line that is one JSON object to the ``history`` Parquet table and each unreadable line
    to ``rejects``; blank lines give nothing. The file sink's commit log lands every line exactly once across
    stops and restarts."""
    parsed = parse_trade_lines(lines)
    outputs = {"history": f"{output_dir}/history", "rejects": f"{output_dir}/rejects"}
    history = history_from_parsed_lines(parsed, keep=("line_id",))
    rejects = parsed.where(parsed.load_status == REJECTED).select("line_id", "file_name", "line")
    queries = [
        _sink(history, outputs["history"], f"{checkpoint_dir}/history", trigger),
        _sink(rejects, outputs["rejects"], f"{checkpoint_dir}/rejects", trigger),
    ]
    return StreamRun(queries, outputs)
