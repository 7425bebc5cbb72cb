"""The pipeline over the smallest landed tables: every stage takes effect and keeps the columns of documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.documents import prose


def test_stages_keep_documents_in_shape(spark, data_root):
    tables = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sharded = corpus_pipeline.run(spark, tables)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sharded.join(docs, "doc_id", "left_anti").isEmpty()
    assert 0 < sharded.select("doc_id").distinct().count() < docs.count()


def test_odd_rows_and_clashing_columns_survive(spark, scratch):
    """Made-up documents with columns named like those that the stages add, and landed tables without any benchmark."""
    names = ["toxicity", "size", "target", "copies", "source_size", "n_words", "n_hit", "item_ids", "leak_spans", "others", "kept"]
    odd = [(None, None, None), (None, "no id", "a"), (1, None, "a"), (2, "", "b"), (3, prose(3, 9000), "b"), (4, "!!", None)]
    rows = [*odd, *((k, prose(k, 40), "abc"[k % 3]) for k in range(10, 90)), (10, prose(10, 40), "b"), (10, prose(10, 40), "b")]
    docs = spark.createDataFrame([(*r, *(f"{n} {r[0]}" for n in names)) for r in rows], ["doc_id", "text", "source", *names])
    spark.createDataFrame([(k, k % 2) for k in range(10, 60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("i", prose(11, 40))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for table in (docs, docs.where("doc_id < 0")):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, table, scratch)
            assert kept.columns[: len(docs.columns)] == docs.columns
            found = kept.collect()
            assert len(found) > 80 or table is not docs
            assert all(r[n] == f"{n} {r.doc_id}" for r in found for n in names)
    assert corpus_pipeline.cut_benchmark_leaks(spark, docs, scratch).where("doc_id = 11").isEmpty()
