"""Prepares a table of documents for training a language model, stage by stage.

Each stage takes what the one before it kept and returns documents again; the last adds each document's shard and slot.
Every stage's result is written as Parquet before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trade_context.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from trade_context.plans.workspace import new_run_folder, read_table

TOXIC_FROM = 0.5
#: The columns that stages read.
READ = ["doc_id", "text", "source"]


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` makes of ids, texts and sources, with the columns of ``docs``.

    The other columns travel in a struct, so none of them can share a name with a column that ``work`` adds.
    """
    others = [c for c in docs.columns if c not in READ]
    packed = docs.select(*READ, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("others"))
    return work(packed).select(*[F.col(c if c in READ else f"others.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic.

    Null and empty texts stay. Repeated rows are judged alike. Without labelled documents all stay.
    """
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _apart(docs, lambda d: toxicity.score_toxicity(d, model).where(F.col("toxicity") < TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates.

    Null texts all stay. Equal texts are one class, whatever their length, and of rows that repeat id and text one stays.
    """
    return _apart(docs, near_duplicates.drop_near_duplicates)


def cut_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark.

    Null and empty texts share none and stay. A document of which nothing else is left goes. ``n_chars``, if there is such
    a column, is the length of what is left.
    """
    benchmark = read_table(spark, tables_dir, "benchmark")
    cut = _apart(docs, lambda d: decontamination.cut_leaks(decontamination.find_leaks(d, benchmark)))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources by weight; a document that it takes twice is there twice.

    A null source is a source of its own. Null and empty texts have no words, so the mix takes them as the draw falls. Rows
    that repeat an id are taken together.
    """
    return _apart(docs, lambda d: mixing.repeat_documents(mixing.mix_sources(d, mixing.weights_in_turn(d))))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in random order within their shards: adds ``shard`` and ``slot``, which replace columns of these names.

    Every row gets a place, null and empty texts and repeated rows included. Rows that share an id share a shard.
    """
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied in turn to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_folder(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
