"""As-of join: each event with the latest fact before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.columns import col, cols


def latest_before(events: DataFrame, facts: DataFrame, keys: Sequence[str], time: str, value: str, *,
                  value_name: str, time_name: str) -> DataFrame:
    """``events`` with the value and time of the latest fact that has the same ``keys`` and a strictly
    earlier ``time``: of several at that time, the one with the largest ``value``.  Both are NULL where
    there is none; a NULL key matches nothing.

    Facts and events are reduced to one row per key and moment before they are put in order, so a busy
    key costs as many rows as it has different times, and each event gets its match by an equality join.
    Events with a NULL key take no part in either, so they can't meet in one task.
    """
    side = [*cols(keys), col(time)]
    whole = F.lit(True)
    for key in keys:
        whole = whole & col(key).isNotNull()
    value_type = facts.schema[value].dataType
    moments = (facts.where(whole).select(*side, col(value).alias("__value"), F.lit(False).alias("__asked"))
               .union(events.where(whole).select(*side, F.lit(None).cast(value_type), F.lit(True)))
               .groupBy(*side).agg(F.max("__value").alias("__value"), F.max("__asked").alias("__asked")))
    earlier = Window.partitionBy(*cols(keys)).orderBy(col(time)).rowsBetween(Window.unboundedPreceding, -1)
    fact = F.when(F.col("__value").isNotNull(), F.struct("__value", col(time).alias("__time")))
    found = (moments.withColumn("__fact", F.last(fact, ignorenulls=True).over(earlier))
             .where("__asked AND __fact IS NOT NULL")
             .select(*side, F.col("__fact.__value").alias(value_name), F.col("__fact.__time").alias(time_name)))
    matched = events.where(whole).join(found, [*keys, time], "left").select(
        *cols(events.columns), value_name, time_name)
    return matched.unionByName(events.where(~whole), allowMissingColumns=True)
