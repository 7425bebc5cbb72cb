"""Where jobs read their tables and write their outputs.

Outputs, stream checkpoints and lineage cuts go under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a folder every executor shares. Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; ``spark.checkpoint.dir`` must name a folder the cluster shares."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/runs/{job}-{uuid.uuid4().hex}"
