"""Forecasts of a series' next value by exponential smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.columns import col

TENTHS = tuple(n / 10 for n in range(1, 10))


def _follow(series: Column, weight: float) -> Column:
    """The level after the last value, and the squared and absolute errors of all forecasts before it."""
    zero = F.lit(0.0)
    start = F.struct(series[0].alias("level"), zero.alias("squares"), zero.alias("off"))

    def step(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return F.struct((weight * value + (1 - weight) * state["level"]).alias("level"),
                        (state["squares"] + error * error).alias("squares"),
                        (state["off"] + F.abs(error)).alias("off"))

    return F.aggregate(F.slice(series, 2, F.greatest(F.size(series) - 1, F.lit(0))), start, step)


def smoothed(df: DataFrame, series: str, weights: Sequence[float] = TENTHS) -> DataFrame:
    """``df`` with the expected next value of each series (an array, oldest value first).

    The level starts at the first value, and each further value moves it by a share, ``smoothing``, of the
    error.  Of ``weights`` the share with the smallest squared errors is taken; among sums within a
    millionth of it, the first.  ``forecast`` is the last level and ``mean_error`` the mean absolute error,
    to six decimal places, NULL for a single value.
    """
    values = F.transform(col(series), lambda value: value.cast("double"))
    tried = F.array(*[F.struct(F.lit(weight).alias("smoothing"), _follow(values, weight).alias("end"))
                      for weight in weights])
    # The difference is compared, as a millionth added to a very large sum is lost.
    least = F.array_min(F.transform("__tried", lambda run: run["end"]["squares"]))
    best = F.filter("__tried", lambda run: run["end"]["squares"] - F.col("__least") < 0.000001)[0]
    errors = F.nullif(F.size(col(series)) - 1, F.lit(0))
    return (df.withColumn("__tried", tried).withColumn("__least", least).withColumn("__best", best)
            .withColumns({"smoothing": F.col("__best.smoothing"), "forecast": F.col("__best.end.level"),
                          "mean_error": F.round(F.col("__best.end.off") / errors, 6)})
            .drop("__tried", "__least", "__best"))
