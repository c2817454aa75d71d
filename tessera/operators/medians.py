"""Exact medians of continuous measures, whatever the number of different values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.columns import col, cols
from tessera.session import checkpoint_root

LARGEST = 1.7976931348623157e308


def _bin(x: Column, low: Column, high: Column, bins: int) -> Column:
    """Number of the range that a value lies in, ascending with it: ``bins`` equal ranges from ``low`` to
    ``high``, one below and one above, and infinite values and NaN on their own."""
    share = F.try_divide(x / 2 - low / 2, high / 2 - low / 2)  # halves: a difference could be infinite
    return (F.when(x == float("-inf"), -2).when(F.isnan(x), bins + 2).when(x == float("inf"), bins + 1)
            .when(x < low, -1).when(x > high, bins)
            .otherwise(F.least(F.floor(F.coalesce(share, F.lit(0.0)) * bins), F.lit(bins - 1)))
            .cast("int"))


def lower_medians(df: DataFrame, factors: Sequence[str], target: str, *, bins: int = 1024) -> DataFrame:
    """``factors`` and ``median``, for every combination of factors with a value: the value at position
    floor((n + 1) / 2) in ascending order.  NULL values are ignored, NaN is the largest value.

    Approximate quantiles give each cell a range about its median.  Each pass over the rows then counts
    them by ranges of values and goes on with the range that holds the median, until this is a single
    value.  Tasks hold at most ``bins`` counters a cell and no rows are shuffled.  The approximation only
    saves passes: were it wrong, the ranges beside it are counted too.
    """
    checkpoint_root(df.sparkSession)
    values = df.where(col(target).isNotNull()).select(
        F.struct(*cols(factors)).alias("cell"), col(target).cast("double").alias("x"))
    near = F.percentile_approx("x", [0.4995, 0.5005], 10_000)
    ranges = values.groupBy("cell").agg(
        F.expr("(count(*) + 1) div 2").alias("rank"), F.min("x").alias("least"), F.max("x").alias("most"),
        near.alias("near")).select(
        "cell", "rank", "least", "most", F.col("near")[0].alias("low"), F.col("near")[1].alias("high"))
    in_order = Window.partitionBy("cell").orderBy("bin")
    while True:
        ranges = ranges.checkpoint()
        if ranges.where("least < most").isEmpty():
            return ranges.select("cell.*", F.col("most").alias("median"))
        low, high = (F.greatest(F.least(name, F.lit(LARGEST)), F.lit(-LARGEST)) for name in ("low", "high"))
        counted = (values.join(ranges, "cell").where("x BETWEEN least AND most")
                   .groupBy("cell", "rank", _bin(F.col("x"), low, high, bins).alias("bin"))
                   .agg(F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most")))
        ranges = (counted.withColumn("upto", F.sum("n").over(in_order))
                  .where("rank > upto - n AND rank <= upto")
                  .select("cell", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), "least", "most",
                          F.col("least").alias("low"), F.col("most").alias("high")))
