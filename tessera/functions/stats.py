"""Moment statistics from exact integer sums.

For integral measures (scores, counts) the count, sum and sum of squares are exact 64-bit
sums, merged across partitions without rounding.  Variance is then
``(n * sum(x^2) - sum(x)^2) / (n * (n - ddof))`` with an exact DECIMAL numerator, i.e. the
exact value rounded once.  For floating measures Spark's own streaming moments are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.columns import col

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType)


def is_integral(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, INTEGRAL)


def exact_moments(x: Column, prefix: str) -> list[Column]:
    """Aggregates ``{prefix}_n``, ``{prefix}_s``, ``{prefix}_ss`` of an integral column."""
    v = x.cast("long")
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.sum(v).alias(f"{prefix}_s"),
        F.sum((v * v).cast("decimal(19,0)")).alias(f"{prefix}_ss"),
    ]


def merge_moments(prefix: str) -> list[Column]:
    """Aggregates that merge partial ``(n, s, ss)`` rows into totals."""
    return [
        F.sum(f"{prefix}_n").cast("long").alias(f"{prefix}_n"),
        F.sum(f"{prefix}_s").cast("long").alias(f"{prefix}_s"),
        F.sum(f"{prefix}_ss").cast("decimal(38,0)").alias(f"{prefix}_ss"),
    ]


def finish_moments(prefix: str) -> dict[str, Column]:
    """Mean and variances from ``{prefix}_n/_s/_ss`` columns.

    Returns ``n``, ``mean``, ``var_pop`` (NULL when n = 0) and ``var_samp`` (NULL when n < 2).
    """
    n = F.col(f"{prefix}_n")
    s = F.col(f"{prefix}_s")
    ss = F.col(f"{prefix}_ss")
    big = "decimal(38,0)"
    numerator = (n.cast(big) * ss.cast(big) - s.cast(big) * s.cast(big)).cast("double")
    nd = n.cast("double")
    return {
        "n": n,
        "mean": F.when(n > 0, s.cast("double") / nd),
        "var_pop": F.when(n > 0, numerator / (nd * nd)),
        "var_samp": F.when(n > 1, numerator / (nd * (nd - 1.0))),
    }


def moment_columns(df: DataFrame, target: str, prefix: str = "m") -> list[Column]:
    """Aggregates for :func:`finish_any` that work for integral and floating targets."""
    if is_integral(df, target):
        return exact_moments(col(target), prefix)
    x = col(target).cast("double")
    return [
        F.count(x).alias(f"{prefix}_n"),
        F.avg(x).alias(f"{prefix}_mean"),
        F.var_pop(x).alias(f"{prefix}_vp"),
        F.var_samp(x).alias(f"{prefix}_vs"),
    ]


def finish_any(df: DataFrame, target: str, prefix: str = "m") -> dict[str, Column]:
    """Finish :func:`moment_columns`: ``n``, ``mean``, ``var_pop``, ``var_samp``."""
    if is_integral(df, target):
        return finish_moments(prefix)
    return {
        "n": F.col(f"{prefix}_n"),
        "mean": F.col(f"{prefix}_mean"),
        "var_pop": F.col(f"{prefix}_vp"),
        "var_samp": F.col(f"{prefix}_vs"),
    }


def moment_names(df: DataFrame, target: str, prefix: str = "m") -> list[str]:
    if is_integral(df, target):
        return [f"{prefix}_n", f"{prefix}_s", f"{prefix}_ss"]
    return [f"{prefix}_n", f"{prefix}_mean", f"{prefix}_vp", f"{prefix}_vs"]
