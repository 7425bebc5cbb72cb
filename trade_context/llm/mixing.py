"""Mixing sources to target weights by capped water-filling, with DataFrame functions only.

Every source gets words in proportion to its weight, but never more than a number of epochs of what it holds; what is cut
off there goes to the others, again by weight. A source is then repeated whole as often as its target allows, and once
more in part: its documents in a seeded random order, up to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trade_context.llm.storage import landed
from trade_context.llm.text import without

SHARE, MOST_EPOCHS, SEED = 1.5, 2.0, 7
WEIGHTS = (5, 2, 1)
#: Single documents that bring a source nearer to its target.
EXTRAS = 2
_KEY_BITS, _BUCKET_BITS = 63, 16


def n_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _draw(seed: int, id_col: str) -> Column:
    """A document's place in the seeded random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - _KEY_BITS)


def weights_in_turn(docs: DataFrame, weights: Sequence[float] = WEIGHTS, *, source_col: str = "source") -> DataFrame:
    """(source, weight): the given weights dealt out in turn to the sources in order of code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", turn.alias("weight"))


def fill_targets(sources: DataFrame, *, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, weight, source_size), one row for each source.

    With the sources that fill up first in front, the level of the others follows from what those before them leave.
    The true water level is the highest of these, and no source gets more than its cap.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = sources.withColumn("level", level)
    return levels.withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything))).drop("level")


def plan_mix(sizes: DataFrame, weights: DataFrame, *, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """What to take of each source, from (source, place, size) rows of all documents.

    ``repeats`` is how often every document is taken; those up to place ``last_place`` and the few at
    ``extra_places``, which best fill what is then missing, are taken once more.
    """
    buckets = sizes.groupBy("source", F.shiftright("place", _KEY_BITS - _BUCKET_BITS).alias("bucket")).agg(
        F.sum("size").alias("words")
    )
    totals = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = totals.join(weights.select(F.col("source").alias("name"), "weight"), F.col("source").eqNullSafe(F.col("name")))
    targets = fill_targets(weighted.drop("name"), share=share, most_epochs=most_epochs)
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    targets = targets.withColumn("repeats", repeats).withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    targets = landed(targets.withColumnRenamed("source", "name"), "mixing-targets")
    of_source = F.col("source").eqNullSafe(F.col("name"))

    # The bucket of places in which the rest runs out, then the document in it.
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    edge = buckets.withColumn("upto", upto).join(targets.where("rest >= 1"), of_source)
    edge = edge.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
    edge = edge.select("name", "bucket", "rest", (F.col("upto") - F.col("words")).alias("reached"))
    inside = sizes.withColumn("in_bucket", F.shiftright("place", _KEY_BITS - _BUCKET_BITS))
    inside = inside.join(edge, of_source & (F.col("in_bucket") == F.col("bucket")))
    running = F.col("reached") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fits = F.col("running") <= F.col("rest")
    cuts = (
        inside.withColumn("running", running)
        .groupBy("name", "bucket", "rest", "reached")
        .agg(F.max(F.when(fits, F.col("place"))).alias("fitting"), F.max(F.when(fits, F.col("running"))).alias("taken"))
        .select(
            "name",
            F.coalesce("fitting", F.shiftleft("bucket", _KEY_BITS - _BUCKET_BITS) - 1).alias("last_place"),
            (F.col("rest") - F.coalesce("taken", "reached")).alias("missing"),
        )
    )
    cuts = cuts.withColumn("extra_places", F.array().cast("array<bigint>"))
    off = F.abs(F.col("size") - F.col("missing"))
    for _ in range(EXTRAS):
        cuts = landed(cuts, "mixing-cuts")
        later = sizes.join(cuts, of_source).where((F.col("place") > F.col("last_place")) & (off < F.col("missing")))
        later = later.where(~F.array_contains("extra_places", F.col("place")))
        best = F.min_by(F.struct("place", "size"), F.struct(off, F.col("place"))).alias("best")
        best = later.groupBy(F.col("name").alias("filled")).agg(best)
        cuts = cuts.join(best, F.col("name").eqNullSafe(F.col("filled")), "left").select(
            "name",
            "last_place",
            (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.array_compact(F.array_append("extra_places", F.col("best.place"))).alias("extra_places"),
        )
    plan = targets.join(cuts.withColumnRenamed("name", "cut_name"), F.col("name").eqNullSafe(F.col("cut_name")), "left")
    return plan.select(F.col("name").alias("mixed_source"), "source_size", "target", "repeats", "last_place", "extra_places")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add how often the mix takes each document: ``copies``, besides ``size``, ``source_size`` and ``target`` in words.

    The mix holds ``share`` times the words of all documents, or as much as ``most_epochs`` of each source give.
    ``weights`` has a positive weight for each source (source, weight), null being a source of its own; documents of
    other sources are left out. Null and empty texts have size 0. Rows with the same id share one draw. The same
    documents and seed always give the same mix. Input columns of the added names are replaced.
    """
    sizes = docs.select(F.col(source_col).alias("source"), _draw(seed, id_col).alias("place"), n_words(F.col(text_col)).alias("size"))
    sizes = sizes.groupBy("source", "place").agg(F.sum("size").alias("size"))  # rows that share an id are taken together
    plan = landed(plan_mix(landed(sizes, "mixing-sizes"), weights, share=share, most_epochs=most_epochs), "mixing-plan")
    kept = without(docs, ["size", *plan.columns, "copies"])
    sized = kept.withColumn("size", n_words(F.col(text_col)))
    taken = _draw(seed, id_col) <= F.col("last_place")
    taken = F.coalesce(taken, F.lit(False)) | F.coalesce(F.array_contains("extra_places", _draw(seed, id_col)), F.lit(False))
    mixed = sized.join(plan, F.col(source_col).eqNullSafe(F.col("mixed_source")))
    return mixed.withColumn("copies", F.col("repeats") + taken.cast("int")).drop(
        "mixed_source", "repeats", "last_place", "extra_places"
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as ``copies`` says, without the columns that ``mix_sources`` added."""
    rows = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("copy", "copies", "size", "source_size", "target")
