"""Relational databases over JDBC: parallel writes and range-split reads.

Both run on Spark's JDBC source.  A read names a numeric column to split on; Spark issues one
query per range in parallel, and simple filters on the result are compiled into each query's
WHERE clause, so the database filters before any row travels.  The bounds only decide the
split points: rows outside them are still read (by the first and last ranges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.columns import col


def write_table(df: DataFrame, url: str, table: str, *, properties: dict[str, str],
                partitions: int = 8, mode: str = "append", batch_size: int = 10_000) -> None:
    """Insert ``df`` into ``table`` from ``partitions`` parallel connections."""
    (df.repartition(partitions).write.mode(mode)
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def read_split(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               partitions: int, *, properties: dict[str, str]) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def split_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Minimum and maximum of ``column`` (one aggregate), for choosing split points."""
    row = df.agg(F.min(col(column)).alias("lo"), F.max(col(column)).alias("hi")).first()
    return int(row["lo"]), int(row["hi"])
