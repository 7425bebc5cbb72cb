"""Join helpers for small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def flag_known(df: DataFrame, key_col: str, dim_keys: DataFrame, dim_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key_col]`` occurs among ``dim_keys[dim_col]`` (null keys are never known).

    The dimension keys are de-duplicated first, so the join cannot multiply rows.
    """
    keys = dim_keys.select(F.col(dim_col).alias(f"_{flag}_key")).where(F.col(f"_{flag}_key").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = df.join(keys, df[key_col] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(f"_{flag}_key")
