"""Bounded, seeded samples of labelled documents, and fitting a model to one in a single task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trade_context.llm.text import held_out

#: Labelled documents that a classifier learns from, for each label. A rarer label gives all it has.
ROWS_PER_LABEL = 8_000


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_label: int = ROWS_PER_LABEL,
) -> DataFrame:
    """About ``rows_per_label`` documents of each label, with columns key, label, weight and text.

    Documents of the held-out fifth, and those without text or label, never enter. A document with several labels counts
    with the smallest. ``weight`` says how many labelled documents a row stands for. The choice hangs on the
    document id alone, so it is the same in every run.
    """
    known = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
        .groupBy(F.col(id_col).alias("sampled_id"))
        .agg(F.min(label_col).alias("label"))
    )
    sizes = known.groupBy(F.col("label").alias("sized_label")).agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "sampled_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = (
        known.join(sizes, known["label"] == sizes["sized_label"])
        .where(draw * F.col("rows") < rows_per_label)
        .select("sampled_id", "label", F.greatest(F.lit(1.0), F.col("rows") / F.lit(float(rows_per_label))).alias("weight"))
    )
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    # At most about rows_per_label small rows for each label, so every task can hold them.
    return texts.join(F.broadcast(chosen), texts["key"] == chosen["sampled_id"]).select("key", "label", "weight", "text")


def fit(sample: DataFrame, learn: Callable[[Iterator[pa.RecordBatch]], Any]) -> Any:
    """What ``learn`` makes of a bounded sample, read in a fixed order by one task, as a broadcast variable."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn(batches))], pa.binary())], ["model"])

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("key"), "key", "text")
    row = ordered.mapInArrow(run, "model binary").first()  # none when the sample is empty
    model = pickle.loads(row[0]) if row else learn(iter(()))
    return sample.sparkSession.sparkContext.broadcast(model)
