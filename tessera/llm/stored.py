"""Intermediate tables in the shared folder, so that a lost executor doesn't repeat earlier steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
