"""The operators applied to landed tables: each job takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trade_context.llm import (
    decontamination,
    fill_in_middle,
    fingerprints,
    language,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    sharding,
    text,
    toxicity,
)
from trade_context.plans.workspace import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words that covers."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, with sources weighed 5, 2, 1."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.weights_in_turn(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to that of an edited text and of another document."""
    return fingerprints.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs.select("doc_id", "text"), language.train_languages(docs))
    return found.select(
        "doc_id",
        text.held_out(F.col("doc_id")).alias("held_out"),
        F.col("language").alias("lang_pred"),
        language.main_share().alias("score"),
        "languages",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passwords, tokens and keys in each document: their number by kind and where they stand."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number(r.kind) for r in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shuffled shards, and its shard if there were 17."""
    docs = read_table(spark, tables_dir, "documents")
    sharded = sharding.shard_documents(docs)
    return sharded.select(
        "doc_id",
        sharding.n_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.SHARDS + 1).alias("grown_shard"),
    )


def _judged(scored: DataFrame, score: str, least: float) -> DataFrame:
    return scored.select(
        "doc_id",
        text.held_out(F.col("doc_id")).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= least).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _judged(toxicity.score_toxicity(docs, model), "toxicity", 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good prose, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, read_table(spark, tables_dir, "labels"))
    return _judged(quality.score_quality(docs, model), "quality", 0.3)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, named for its smallest id."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id")


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a language model of all others."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the result and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = fill_in_middle.fill_in_middle(docs)
    restored = fill_in_middle.restore(F.col("text"), F.col("form"))
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: what the rules find by kind, and where it and what the tagger adds stand."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tagger = personal_data.train_tagger(personal_data.label_by_rules(docs))
    found = personal_data.find_personal_data(docs, tagger)
    by_rule = F.filter("personal_data", lambda s: s["by_rule"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(k) for k in personal_data.KINDS],
        F.sha2(places(by_rule).cast("binary"), 256).alias("base_sha256"),
        places(F.col("personal_data")).alias("spans"),
    )
