"""Tables that a stream keeps correcting.

Each batch is summed up on its own and written as a part, and all other parts are left alone.  A view puts
the parts together, so it shows the whole result at any time.  What a batch costs follows its own lines, not
what came before it.  A part is named after its batch: one that is run again after a failure replaces what it
wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.columns import quote
from tessera.sources.tables import create_external_table, sql_string


def _create(spark: SparkSession, table: str, schema: T.StructType, result: str, path: str) -> None:
    """The table of parts and the view ``table``, unless they are there."""
    parts = f"{table}_parts"
    if not spark.catalog.tableExists(quote(parts)):
        create_external_table(spark, parts, T.StructType([*schema, T.StructField("part", T.LongType())]),
                              path, fmt="parquet", partition_by=["part"])
    spark.sql(f"CREATE VIEW IF NOT EXISTS {quote(table)} AS {result.format(parts=quote(parts))}")


def publish_parts(lines: DataFrame, summed: Callable[[DataFrame], DataFrame], result: str, *, checkpoint: str,
                  table: str, table_path: str, state_partitions: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Starts a stream that writes ``summed`` of each batch of ``lines``; the view ``table`` always shows
    ``result``, a query that merges the rows of all ``{parts}``.

    ``state_partitions`` is the number of partitions that a batch is grouped in; the session setting is
    restored afterwards.
    """
    spark = lines.sparkSession
    _create(spark, table, summed(lines).schema, result, table_path)

    def add(batch: DataFrame, number: int) -> None:
        folder = f"{table_path}/part={number}"
        summed(batch).write.mode("overwrite").parquet(folder)
        batch.sparkSession.sql(f"ALTER TABLE {quote(table + '_parts')} ADD IF NOT EXISTS "
                               f"PARTITION (part = {number}) LOCATION {sql_string(folder)}")

    setting = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(setting)
    if state_partitions:
        spark.conf.set(setting, str(int(state_partitions)))
    try:
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(setting, previous)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume every file present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
