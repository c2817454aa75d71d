"""File sources and sinks: CSV, JSON Lines, Parquet, ORC and file layouts.

CSV options are chosen for exact round trips: RFC-4180 quote escaping, no whitespace trimming,
NULL as an empty field and the empty string as ``""``.  Writers fail when the target exists
unless the caller asks for another save mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.columns import col

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table of a folder of tables, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", single_file: bool = False,
              sort_by: Sequence[Column] | None = None,
              partition_by: Sequence[str] | None = None) -> None:
    """Headed CSV.  ``single_file`` funnels the rows through one task (one file, or one file
    per ``partition_by`` folder): for bounded reports only.

    ``sort_by`` orders the single file (or each file) without a global sort.
    """
    if single_file:
        out = df.repartition(*[col(c) for c in partition_by]) if partition_by else df.repartition(1)
    else:
        out = df
    if sort_by:
        # The writer sorts by folder unless the rows are in that order already.
        out = out.sortWithinPartitions(*[col(c) for c in partition_by or ()], *sort_by)
    writer = out.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, *, schema: T.StructType | None = None,
             infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Headed CSV: under ``schema``, with type inference (an extra pass), or all strings."""
    reader = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
    reader = reader.option("emptyValue", "").option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns, keeping position; invalid text raises under ANSI mode."""
    return df.withColumns({name: col(name).cast(t) for name, t in types.items()})


def write_json(df: DataFrame, path: str, *, mode: str = "errorifexists",
               partition_by: Sequence[str] | None = None) -> None:
    """JSON Lines; NULL fields are omitted."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines under a declared schema (no inference pass), else inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def cluster_for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows of each partition value into few tasks before a ``partitionBy`` write.

    The ``rebalance`` hint hash-partitions on the partition columns; adaptive execution then
    splits partitions that came out too large (a value holding a large share of the rows is
    written by several tasks) and merges small ones.  The write makes about one file per value
    instead of one per task and value, without a sampling pass over the input.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, *, mode: str = "errorifexists",
                  compression: str = "snappy", partition_by: Sequence[str] | None = None,
                  max_records_per_file: int | None = None, cluster: bool = True) -> None:
    """Parquet.  With ``partition_by`` one folder per value; ``cluster`` first groups rows of a
    value into few tasks (see :func:`cluster_for_partitioned_write`)."""
    if partition_by and cluster:
        df = cluster_for_partitioned_write(df, partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_orc(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     where: Column | None = None) -> DataFrame:
    """Read a ``partitionBy`` folder under the declared schema; a filter on a partition column
    prunes whole directories before any file is opened."""
    df = spark.read.schema(schema).parquet(path)
    return df.where(where) if where is not None else df


def write_sorted_within_partitions(df: DataFrame, path: str, sort_by: Sequence[Column], *,
                                   mode: str = "errorifexists") -> None:
    """Each written file is sorted by ``sort_by``; no global sort.  Rows are first dealt to tasks of bounded
    size, as a well compressed file of a few MB can hold more rows than a task can sort in memory."""
    keys = [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    df.hint("rebalance", *keys).sortWithinPartitions(*sort_by).write.mode(mode).parquet(path)


def cluster_by_key(df: DataFrame, key: str, partitions: int, merged: int) -> DataFrame:
    """Hash-partition rows by ``key`` into ``partitions`` (all rows of a key, NULL included,
    share one), then merge neighbouring partitions down to ``merged`` without a shuffle."""
    return df.repartition(partitions, col(key)).coalesce(merged)
